"""Tests that fuzzy line deduplication limits intermediate data without losing candidate pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lexitide.llm import line_dedup
from lexitide.llm.line_dedup import FuzzyDedupConfig
from lexitide.llm.shared_keys import shared_buckets
from lexitide.sources import scratch
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_sentence,
)
from tests.support import physical_plan


def test_buckets_contain_all_members_sharing_a_key(spark):
    rng = random.Random(0)
    values = [rng.randrange(1500) for _ in range(2000)] + [7] * 500
    members_df = spark.createDataFrame(
        list(enumerate(values)), "member BIGINT, value INT"
    )
    with shared_buckets(
        members_df.withColumn("key", F.xxhash64("value")), len(values), 12
    ) as buckets_df:
        members_by_bucket = dict(buckets_df.collect())
    groups = (
        [member for member, member_value in enumerate(values) if member_value == value]
        for value in set(values)
    )
    assert sorted(members_by_bucket.values()) == sorted(
        group for group in groups if len(group) > 1
    )


def test_buckets_of_any_size_are_complete_and_use_whole_stage_codegen(spark, configure):
    configure("spark.sql.codegen.wholeStage", "false")
    configure("spark.sql.adaptive.enabled", "false")
    sizes = [*range(1, 300), 1024, 1025, 4096, 4097, 20_000]
    sizes_df = spark.createDataFrame([(size,) for size in sizes], "size BIGINT")
    members_df = sizes_df.selectExpr(
        "xxhash64(size) AS key", "explode(sequence(1, size)) AS member"
    )
    with shared_buckets(members_df, sum(sizes), 15) as buckets_df:
        assert re.search(
            r"\*\(\d+\) Generate posexplode\(entries", physical_plan(buckets_df)
        )
        members_by_bucket = dict(buckets_df.collect())
    assert sorted(members_by_bucket.values()) == [
        list(range(1, size + 1)) for size in sizes[1:]
    ]


@pytest.mark.parametrize("min_percent", [0, 50, 90, 100])
def test_length_bins_do_not_exclude_potential_matches(spark, min_percent):
    lengths_df = spark.range(1, 100_000).selectExpr(
        "explode(array(id, id * 10007)) AS longer"
    )
    min_length = F.expr(f"greatest((longer * {min_percent} + 99) DIV 100, 1)")
    bin_gap = line_dedup._length_bin(lengths_df.longer) - line_dedup._length_bin(
        min_length
    )
    assert lengths_df.agg(F.max(bin_gap)).first()[0] <= line_dedup._max_length_bin_gap(
        FuzzyDedupConfig(min_percent)
    )


def test_sketches_are_materialized_per_line_not_per_bucket(spark, monkeypatch):
    row_counts = []
    original_store = scratch._store_and_measure

    def store_spy(write_fn, df, aggregates):
        stored_df, metrics = original_store(write_fn, df, aggregates)
        if "sketch" in stored_df.columns:
            row_counts.append(stored_df.count())
        return stored_df, metrics

    monkeypatch.setattr(scratch, "_store_and_measure", store_spy)
    rng = random.Random(1)
    originals = [generate_sentence(rng, 60) for _ in range(10)]
    lines_df = create_documents_df(
        spark, originals + [replace_random_words(rng, line, 1) for line in originals]
    ).toDF("node", "line")
    candidate_pairs = (
        line_dedup._find_candidates(lines_df, 60, FuzzyDedupConfig())
        .select("node", "other")
        .collect()
    )
    assert sorted(map(sorted, candidate_pairs)) == [[n, n + 10] for n in range(10)]
    assert max(row_counts) == 20
