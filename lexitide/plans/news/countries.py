"""Event aggregations by country. Weeks start on Thursday; ties are broken in ascending lexicographic order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.functions.events import (
    PROTEST_CLASSES,
    VIOLENT_CLASSES,
    country_keys,
    has_state_actor,
    in_classes,
    mention_weight,
)
from lexitide.operators.ranking import top_k
from lexitide.operators.trends import sum_weights, top_keys
from lexitide.plans.news.inputs import read_events
from lexitide.sources.scratch import checkpoint
from lexitide.sources.tables import read_table


def weekly_countries_unified(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Report each week's top countries, normalizing actor and location codes to a canonical country name.

    Names come from the ``country_codes`` table, falling back to the code if there is no match. Returns
    ``(week_start, country, total, rank)``.
    """
    names_by_code = read_table(spark, source, "country_codes").groupBy(
        F.lower("code").alias("code")
    )
    codes = read_events(spark, source).select(
        "week_start", F.explode(country_keys()).alias("code")
    )
    totals = (
        codes.groupBy("week_start", "code")
        .count()
        .join(names_by_code.agg(F.min("country").alias("name")), "code", "left")
        .groupBy("week_start", F.coalesce("name", "code").alias("country"))
        .agg(F.sum("count").alias("total"))
    )
    return top_keys(totals, k, key="country")


def weekly_conflict_pairs(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Report each week's top directed pairs of distinct actor countries by mentions of violent events.

    Returns ``(week_start, source_country, target_country, total, n_events, rank)``.
    """
    pair_cols = ["source_country", "target_country"]
    conflict_events = (
        read_events(spark, source)
        .filter(in_classes(VIOLENT_CLASSES))
        .select(
            "week_start", "actor1_country", "actor2_country", mention_weight(default=1)
        )
        .toDF("week_start", *pair_cols, "weight")
        .filter(
            "source_country != '' AND target_country != '' AND source_country != target_country"
        )
    )
    return top_k(
        sum_weights(conflict_events, ["week_start", *pair_cols]),
        ["week_start"],
        [F.desc("total"), *pair_cols],
        k,
    )


def country_activity_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count violent, protest and state-actor events by country and week, with all subtotals.

    A null ``country`` or ``week_start`` marks a subtotal; an empty ``country`` groups events with no
    country. Returns ``(country, week_start, n_events, n_violent, n_protests, n_state, violent_share)``.
    """
    count_conditions = {
        "n_events": F.lit(True),
        "n_violent": in_classes(VIOLENT_CLASSES),
        "n_protests": in_classes(PROTEST_CLASSES),
        "n_state": has_state_actor(),
    }
    # Pre-aggregate before the cube, which expands each input row into four.
    return (
        read_events(spark, source)
        .groupBy(F.col("location_country").alias("country"), "week_start")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .cube("country", "week_start")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .withColumn("violent_share", F.col("n_violent") / F.col("n_events"))
    )


def country_top_event_codes(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """List each country's most frequent event codes, with descriptions from the ``event_codes`` table.

    Returns ``(country, event_code, description, n, share, rank)``; ``share`` is relative to the country's total.
    """
    counts = checkpoint(
        read_events(spark, source)
        .filter(F.col("location_country") != "")
        .groupBy(F.col("location_country").alias("country"), "event_code")
        .agg(F.count("*").alias("n"))
    )
    return (
        top_k(counts, ["country"], [F.desc("n"), "event_code"], k)
        .join(counts.groupBy("country").agg(F.sum("n").alias("total")), "country")
        .join(read_table(spark, source, "event_codes"), "event_code", "left")
        .select(
            "country",
            "event_code",
            "description",
            "n",
            (F.col("n") / F.col("total")).alias("share"),
            "rank",
        )
    )
