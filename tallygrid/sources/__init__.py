"""Readers and writers: tables, collections, CSV, text, bulk files and random matrices."""
