"""Spark jobs for document collections, text, sparse matrices and job logs."""

__version__ = "0.1.0"
