"""Weekly trends for keys other than actors and places."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.functions.dates import DAYS_PER_WEEK, to_utc_date, utc_midnight
from lexitide.functions.text import link_words
from lexitide.operators.ranking import top_k
from lexitide.operators.trends import (
    TRENDING_RULE,
    RankingRule,
    apply_rule,
    window_totals,
)
from lexitide.plans.news.inputs import read_events
from lexitide.sources.tables import read_table


def rising_link_words(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Find the headline words in story URLs with the largest week-over-week gain.

    Each URL counts once per week, regardless of how many events cite it. Returns
    ``(week_start, word, n_links, gain, rank)`` for words with a positive gain.
    """
    counts_df = (
        read_events(spark, source)
        .select("week_start", "link")
        .distinct()
        .select("week_start", F.explode(link_words("link")).alias("word"))
        .groupBy("week_start", "word")
        .agg(F.count("*").alias("n_links"))
    )
    prev_week_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    gains_df = counts_df.withColumn(
        "gain",
        F.col("n_links")
        - F.coalesce(F.sum("n_links").over(prev_week_window), F.lit(0)),
    )
    return top_k(
        gains_df.filter(F.col("gain") > 0), ["week_start"], [F.desc("gain"), "word"], k
    )


def keyed_log_trends(
    spark: SparkSession,
    source: str,
    table: str = "events",
    time: str = "ts",
    key: str = "user_id",
    weight: str | None = None,
    days: int = DAYS_PER_WEEK,
    k: int = TRENDING_RULE.k,
    min_share: float = TRENDING_RULE.min_share,
) -> DataFrame:
    """Apply the trending leaders report's top-``k`` and minimum-share rule to any timestamped log.

    ``time``, ``key`` and ``weight`` are column names in ``table``; without ``weight`` each row counts
    once. Rows with a null in any of them are dropped. Uses tumbling windows of ``days`` days in UTC,
    aligned to 1970-01-01. Returns ``(week_start, <key>, total, rank, share)``.
    """
    log_df = read_table(spark, source, table)
    event_date = (
        to_utc_date(time)
        if dict(log_df.dtypes)[time] == "timestamp"
        else F.col(time).cast("date")
    )
    keyed_df = (
        log_df.select(utc_midnight(event_date), key, weight or F.lit(1))
        .toDF("event_time", "key", "weight")
        .dropna()
    )
    return apply_rule(
        window_totals(keyed_df, f"{days} days"),
        RankingRule(k, min_share=min_share),
        ["window"],
    ).select(
        to_utc_date("window.start").alias("week_start"),
        F.col("key").alias(key),
        "total",
        "rank",
        F.try_divide("total", "top_total").alias("share"),
    )
