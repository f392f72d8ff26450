"""Test that corpus queries return the same results when all shuffle output is lost between steps."""

from __future__ import annotations

import pytest

from tallygrid.llm import queries
from tests.support import simulate_executor_loss, collect_sorted


@pytest.mark.parametrize(
    "name",
    ["substring_dedup", "simhash_near_dedup", "wavelet_token_shards", "ring_sharding"],
)
def test_executor_loss_before_each_write_does_not_change_results(
    unbroadcast, corpora, monkeypatch, name
):
    query = getattr(queries, name)
    dataframe_cls = type(unbroadcast.range(0))
    baseline_df = query(unbroadcast, corpora["odd"])
    original_write = dataframe_cls.write.fget
    expected = collect_sorted(baseline_df)

    def write_after_executor_loss(df):
        simulate_executor_loss(unbroadcast)
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_after_executor_loss))
    assert (
        collect_sorted(query(unbroadcast, corpora["odd"]))
        == collect_sorted(baseline_df)
        == expected
    )
