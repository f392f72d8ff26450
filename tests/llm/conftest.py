from __future__ import annotations

import pytest

from tests.llm.corpora import make_edge_case_docs, make_edge_case_items, write_corpus
from tests.support import data_dir


@pytest.fixture(scope="session")
def corpora(tmp_path_factory):
    """Return corpus directories by name: the provided dataset, edge-case tables and empty tables."""
    labels = [(7, 1), (8, 0), (8, 0), (9, None), (None, 1), (50, 0), (999, 1)]
    return {
        "given": data_dir("sf0.01"),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd-corpus"),
            make_edge_case_docs(),
            make_edge_case_items(),
            labels,
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus")),
    }
