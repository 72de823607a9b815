"""Stateful jobs on a stream of export files. Late events are never dropped."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.functions.dates import to_utc_date, utc_midnight
from lexitide.functions.events import PROTEST_CLASSES, in_classes, mention_weight
from lexitide.operators.events import (
    BAD_DATE,
    get_located_events,
    explode_named_actors,
    parse_lines,
    to_events,
)
from lexitide.operators.trends import HOTSPOT_RULE, sum_weights
from lexitide.sources.exports import stream_export_lines
from lexitide.sources.scratch import materialize, output_folder
from lexitide.sources.store import TableStore
from lexitide.streaming.running import (
    create_append_writer,
    create_foreach_batch_writer,
    run_snapshot_stream,
    read_appended,
    run_to_completion,
)

_ALERTS_SCHEMA = "week_start DATE, place STRING, alert_date DATE, total BIGINT"
_PENDING_SCHEMA = "week_start DATE, place STRING, delivery TIMESTAMP_NTZ, total BIGINT"


def stream_distinct_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate event lines, however late duplicates arrive, and append them to ``<output>/events``.

    The state holds the SHA-256 of each raw line, so a correction counts as a new line. Lines
    with an invalid date go to ``<output>/rejected``. Returns the table's
    ``(event_id, event_date, root_code, location)``.
    """
    folder = output_folder(spark, output)
    lines_df = stream_export_lines(spark, source, files_per_batch)
    events_df = to_events(lines_df).select(
        F.unhex(F.sha2("line", 256)).alias("digest"),
        "event_id",
        "event_date",
        "root_code",
        "location",
    )
    distinct_df = (
        _deduplicate_within_batches(events_df).dropDuplicates(["digest"]).drop("digest")
    )
    parsed_df = parse_lines(lines_df).select(
        "file_name", "line", F.col("problem").alias("reason")
    )
    rejected_df = parsed_df.filter(F.col("reason") == BAD_DATE)
    run_to_completion(
        spark,
        create_append_writer(distinct_df, folder, "events"),
        create_append_writer(rejected_df, folder, "rejected"),
    )
    return read_appended(spark, folder, "events", distinct_df.schema)


def stream_rolling_protests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    days: int = 7,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count protests per country over a sliding window of ``days`` days.

    The window advances daily, so a spike in protests is not split at a week boundary.
    Returns ``(country, last_day, n_events, total)``; ``total`` sums mentions, using 1 where they are invalid.
    """
    protests_df = (
        to_events(stream_export_lines(spark, source, files_per_batch))
        .filter(in_classes(PROTEST_CLASSES) & (F.col("location_country") != ""))
        .withColumn("weight", mention_weight(default=1))
    )
    window = F.window(utc_midnight("event_date"), f"{days} days", "1 day")
    rolling_df = sum_weights(
        protests_df, [F.col("location_country").alias("country"), window]
    ).select(
        "country",
        F.date_sub(to_utc_date("window.end"), 1).alias("last_day"),
        "n_events",
        "total",
    )
    return run_snapshot_stream(
        rolling_df, output_folder(spark, output), "rolling_protests"
    )


def stream_violence_episodes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_gap_days: int = 3,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each place's violent events into episodes with at most ``max_gap_days`` between events.

    A late event can merge two episodes. Returns ``(place, first_date, last_date, n_events, total)``,
    including open episodes.
    """
    # Event times are at midnight, so an extra 12 hours keeps the maximum gap inside the session boundary.
    session_window = F.session_window(
        utc_midnight("event_date"), f"{max_gap_days * 24 + 12} hours"
    )
    episodes_df = (
        get_located_events(
            to_events(stream_export_lines(spark, source, files_per_batch))
        )
        .groupBy("place", session_window)
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").alias("n_events"),
            F.sum("weight").alias("total"),
        )
        .drop("session_window")
    )
    return run_snapshot_stream(episodes_df, output_folder(spark, output), "episodes")


def stream_hotspot_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_total: int = HOTSPOT_RULE.min_total,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert as soon as a place's violence coverage for a week exceeds ``min_total``.

    The running total is checked after each delivery, so files must arrive in delivery order. A delivery may
    span batches: its alerts are pending until a later delivery appears or all available input is read.
    Alerts are appended to the ``alerts`` table of the store at ``<output>/alerts`` and are never updated.
    Returns that table's ``(week_start, place, alert_date, total)``.
    """
    folder = output_folder(spark, output)
    store = TableStore(spark, folder.path("alerts"))
    group_cols = ["week_start", "place"]
    # Each event is counted under its delivery and under a null delivery that acts as a rollup. For each
    # updated place and week, a batch then emits the cumulative total and a subtotal for each of its deliveries.
    events_df = get_located_events(
        to_events(stream_export_lines(spark, source, files_per_batch))
    )
    events_df = events_df.withColumn(
        "delivery", F.explode(F.array("delivered_at", F.lit(None)))
    )
    totals_df = events_df.groupBy(*group_cols, "delivery").agg(
        F.sum("weight").alias("weight")
    )

    def stage_alerts(breaches_df: DataFrame) -> None:
        alerts_df = breaches_df.groupBy(*group_cols).agg(
            F.min("delivery").cast("date").alias("alert_date"),
            F.min_by("total", "delivery").alias("total"),
        )
        store.stage_append(
            "alerts",
            alerts_df.join(
                store.read("alerts", _ALERTS_SCHEMA), group_cols, "left_anti"
            ),
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = materialize(batch_df)
        # The running total as of a delivery is the cumulative total minus the subtotals of later deliveries.
        window = Window.partitionBy(*group_cols).orderBy(F.desc_nulls_first("delivery"))
        delta = F.when(F.col("delivery").isNull(), F.col("weight")).otherwise(
            -F.col("weight")
        )
        running_df = updates_df.withColumn(
            "total",
            F.sum(delta).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        unchanged_df = store.read("pending", _PENDING_SCHEMA).join(
            updates_df, [*group_cols, "delivery"], "left_anti"
        )
        breaches_df = unchanged_df.unionByName(
            running_df.filter(F.col("total") > min_total).drop("weight")
        )

        latest_delivery = updates_df.agg(F.max("delivery").cast("string")).first()[0]
        is_complete = (
            F.col("delivery") < F.lit(latest_delivery).cast("timestamp_ntz")
        ).eqNullSafe(True)
        stage_alerts(breaches_df.filter(is_complete))
        store.stage("pending", breaches_df.filter(~is_complete))
        store.commit()

    run_to_completion(
        spark,
        create_foreach_batch_writer(
            totals_df, folder, "alerts", "update", process_batch
        ),
    )
    pending_df = store.read("pending", _PENDING_SCHEMA)
    if not pending_df.isEmpty():
        stage_alerts(pending_df)
        store.stage("pending", pending_df.limit(0))
        store.commit()
    return store.read("alerts", _ALERTS_SCHEMA)


def stream_approx_top_actors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_share: float = 0.01,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Estimate each week's most frequent actors without a watchlist or an exact count per name.

    The state is one frequent-items sketch per week, whose error is under a quarter of ``min_share``.
    Every name with at least ``min_share`` of a week's occurrences is reported, and none with under half of that.
    Returns ``(week_start, name, estimate, week_total)``.
    """
    k = int(2 / min_share) + 1
    max_items_tracked = int(16 / min_share) + 1
    top_actors_df = (
        explode_named_actors(
            to_events(stream_export_lines(spark, source, files_per_batch))
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("week_total"),
            F.expr(f"approx_top_k(name, {k}, {max_items_tracked})").alias("top"),
        )
        .select("week_start", F.inline("top").alias("name", "estimate"), "week_total")
        .filter(F.col("estimate") >= F.col("week_total") * (0.75 * min_share))
    )
    return run_snapshot_stream(
        top_actors_df, output_folder(spark, output), "top_actors"
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming deduplication sends every copy of a row to one task, so this step runs first to reduce skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
