"""Data quality checks for the news feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.operators.events import BAD_DATE, BLANK, TEXT_FIELDS, parse_lines
from lexitide.plans.news.inputs import read_events
from lexitide.sources.exports import read_export_lines
from lexitide.sources.tables import read_table


def news_file_validation(spark: SparkSession, source: str) -> DataFrame:
    """Check each delivered file for malformed lines before they cause a strict run to fail.

    Returns one row per ``file_name``. ``n_blank``, ``n_events`` and ``n_bad_date`` sum to ``n_lines``.
    Among events, ``n_short`` are truncated before ``location_country``, ``n_bad_mentions`` lack integer
    mentions, and ``n_repeats`` duplicate a line in the same file. ``passes`` is true if no date is invalid.
    """
    is_event = F.col("problem").isNull()
    count_conditions = {
        "n_lines": F.lit(True),
        "n_blank": F.col("problem") == BLANK,
        "n_events": is_event,
        "n_bad_date": F.col("problem") == BAD_DATE,
        "n_short": is_event & (F.col("n_fields") <= TEXT_FIELDS["location_country"]),
        "n_bad_mentions": is_event & F.col("mentions").isNull(),
    }
    # Group by SHA-256 digest instead of the full line, which cuts the shuffle size to a tenth.
    distinct_lines = (
        parse_lines(read_export_lines(spark, source))
        .groupBy(
            "file_name", F.when(is_event, F.unhex(F.sha2("line", 256))).alias("digest")
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    return distinct_lines.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        (F.sum("n_events") - F.count("digest")).alias("n_repeats"),
        (F.sum("n_bad_date") == 0).alias("passes"),
    )


def news_unlisted_codes(spark: SparkSession, source: str) -> DataFrame:
    """Find codes in the feed that are missing from the ``event_codes`` and ``country_codes`` lookup tables.

    Returns ``(kind, code, n, first_date, last_date)``. Matching is case-insensitive and accepts
    country codes from either coding scheme.
    """
    kind_by_field = {
        "event_code": "event_code",
        "actor1_country": "actor_country",
        "actor2_country": "actor_country",
        "location_country": "location_country",
    }
    code_structs = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), F.col(field).alias("code"))
            for field, kind in kind_by_field.items()
        )
    )
    code_stats = (
        read_events(spark, source)
        .select("event_date", F.inline(code_structs))
        .filter(F.col("code") != "")
        .groupBy("kind", "code")
        .agg(
            F.count("*").alias("n"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    event_codes = read_table(spark, source, "event_codes").select(
        F.lit(True), F.lower("event_code")
    )
    country_codes = read_table(spark, source, "country_codes").select(
        F.lit(False), F.lower("code")
    )
    return (
        code_stats.withColumn("is_event_code", F.col("kind") == "event_code")
        .join(
            event_codes.union(country_codes).toDF("is_event_code", "code"),
            ["is_event_code", "code"],
            "left_anti",
        )
        .select(code_stats.columns)
    )


def delivery_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of days from event date to delivery, for choosing a late-data cutoff.

    Returns ``(delay_days, n_events, share_within)``, where ``share_within`` is the cumulative fraction
    of events with that delay or less.
    """
    delay = F.datediff(F.col("delivered_at").cast("date"), "event_date").alias(
        "delay_days"
    )
    delay_counts = (
        read_events(spark, source).groupBy(delay).agg(F.count("*").alias("n_events"))
    )
    # The unpartitioned window has one row per distinct delay, so its size depends on the date range, not data volume.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return delay_counts.withColumn(
        "share_within",
        F.sum("n_events").over(cumulative_window)
        / F.sum("n_events").over(total_window),
    )
