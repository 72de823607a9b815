"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators.events import explode_named_actors
from lexitide.plans.news.inputs import read_events

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_actors(
    spark: SparkSession, source: str, precision: int = 12
) -> DataFrame:
    """Estimate the number of distinct actors in each country, per week and overall.

    The weekly HyperLogLog sketches are merged into an overall row with a null ``week_start``. The default
    precision gives a standard error of 1.6%. Returns ``(country, week_start, n_appearances, n_actors)``.
    """
    weekly_sketches = (
        explode_named_actors(
            read_events(spark, source).filter(F.col("location_country") != "")
        )
        .groupBy(F.col("location_country").alias("country"), "week_start")
        .agg(
            F.count("*").alias("n"), F.hll_sketch_agg("name", precision).alias("sketch")
        )
    )
    return (
        weekly_sketches.withColumn(
            "week_start", F.explode(F.array("week_start", F.lit(None)))
        )
        .groupBy("country", "week_start")
        .agg(
            F.sum("n").alias("n_appearances"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_actors"),
        )
    )


def approx_mention_quantiles(
    spark: SparkSession, source: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate quantiles of mentions per event by week and class, for tuning report thresholds.

    Each quantile is an observed value with a relative rank error of at most ``1 / accuracy``. Returns
    ``(week_start, root_code, n_events, p50, p90, p99)`` over events with integer mentions.
    """
    quantiles = F.percentile_approx("mentions", list(_QUANTILES.values()), accuracy)
    return (
        read_events(spark, source)
        .filter(F.col("mentions").isNotNull())
        .groupBy("week_start", "root_code")
        .agg(
            F.count("*").alias("n_events"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
