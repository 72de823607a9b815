"""Tests for partitioning in key phrase extraction."""

from lexitide.plans.words import statistics
from tests.support import rows, write_library


def test_partition_count_scales_with_text_size(spark, tmp_path, monkeypatch):
    partition_counts = []
    original_successor_counts = statistics.successor_counts

    def successor_counts_spy(lines_df, by):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return original_successor_counts(lines_df, by)

    monkeypatch.setattr(statistics, "successor_counts", successor_counts_spy)
    monkeypatch.setattr(statistics, "TEXT_BYTES_PER_TASK", 2)
    key_phrases_df = statistics.book_key_phrases(
        spark, write_library(tmp_path, [["a b"] * 3, ["a b", "c d", "c d"]])
    )
    assert rows(key_phrases_df) == [
        (0, "a", "b", 3, 2, 1.5, 1),
        (1, "c", "d", 2, 1, 2.0, 1),
    ]
    assert partition_counts == [9]
