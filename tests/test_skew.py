"""Tests for joins and ranking on skewed keys."""

import pytest
from pyspark.sql import functions as F

from lexitide.operators.joins import Lookup, Salting, skew_safe_join, with_group_totals
from lexitide.operators.ranking import rank_within_groups, top_k, with_global_row_number
from lexitide.session import get_broadcast_threshold
from lexitide.sources.scratch import materialize
from tests.support import physical_plan, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a few have a null key."""
    return materialize(
        spark.range(6000).selectExpr(
            "id", "nullif(if(id % 2 = 0, 0, id % 500), 499) AS key"
        )
    )


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("10485760b", 10 << 20), ("64MB", 64 << 20), ("1k", 1024), ("-1", -1)],
)
def test_broadcast_threshold_is_read_from_session_config(
    spark, configure, setting, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(spark) == limit


def test_broadcast_depends_on_byte_size_not_row_count(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert Lookup.of(spark.range(10).selectExpr("id", "'x' AS text")).fits_broadcast
    assert not Lookup.of(
        spark.range(10).selectExpr("id", "array(repeat('x', 2000)) AS texts")
    ).fits_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(400).selectExpr("id % 300 AS key", "id AS value")
    joined_df = skew_safe_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(joined_df) and "Broadcast" not in physical_plan(
        joined_df
    )
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))


def test_salting_distributes_duplicate_rows(skewed, as_if_large):
    duplicates_df = skewed.drop("id")
    salting = Salting.measure(duplicates_df, ["key"])
    group_counts_df = salting.scatter(duplicates_df).groupBy(*salting.keys).count()
    assert len(salting.hot_hashes) == 1
    assert group_counts_df.agg(F.max("count")).first()[0] <= 500


def test_group_totals_are_added_to_every_row(skewed, as_if_large):
    totals_df = with_group_totals(skewed.dropna(), ["key"], n=F.count("*"))
    assert rows(totals_df.groupBy("n").count()) == [(12, 2988), (3000, 3000)]


def test_global_row_numbers_are_contiguous_across_partitions(skewed, as_if_large):
    numbered_df = with_global_row_number(skewed, [F.desc("id")], "position")
    assert rows(numbered_df.select("position", "id")) == [
        (position, 6000 - position) for position in range(1, 6001)
    ]


def test_ranks_within_a_group_span_partitions(skewed, as_if_large):
    ranked_df = rank_within_groups(skewed, ["key"], ["id"])
    assert rows(ranked_df) == rows(
        skewed.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id)")
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_handles_small_and_large_k(skewed, k):
    top_df = top_k(skewed, ["key"], ["id"], k).filter("key = 0")
    assert rows(top_df) == [(2 * index, 0, index + 1) for index in range(k)]
