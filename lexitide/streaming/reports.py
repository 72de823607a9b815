"""Weekly reports computed from a stream of export files.

They have the same rows, files and settings as the batch jobs in :mod:`lexitide.plans.news.reports`.
A stream maintains one total per week and key, and re-ranks each week's keys after every micro-batch.
Invalid lines are appended to ``<output>/rejected``, or fail the job if ``strict`` is set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.functions.dates import DAYS_PER_WEEK, to_utc_date, utc_midnight
from lexitide.functions.events import VIOLENT_CLASSES
from lexitide.operators import reports as R
from lexitide.operators.events import BAD_DATE, parse_lines
from lexitide.operators.trends import (
    HOTSPOT_RULE,
    TRENDING_RULE,
    RankingRule,
    add_totals,
    top_keys,
    collect_weekly_lists,
    window_totals,
)
from lexitide.plans.news.inputs import WatchlistArgument, load_watchlist
from lexitide.sources.exports import stream_export_lines
from lexitide.sources.files import Folder
from lexitide.sources.reports import write_reports
from lexitide.sources.scratch import output_folder
from lexitide.sources.store import TableStore
from lexitide.streaming.running import (
    create_append_writer,
    create_foreach_batch_writer,
    run_to_completion,
)

LATE = "late"

_TOTALS_SCHEMA = (
    "report STRING, week_start DATE, key STRING, total BIGINT, n_events BIGINT"
)
_RANKED_SCHEMA = "report STRING, week_start DATE, key STRING, total BIGINT, rank INT"
_CLOSED_WEEKS_SCHEMA = "week_start DATE, event_code STRING, total BIGINT, rank INT"


def run_report_stream(
    lines_df: DataFrame,
    reports: Sequence[R.Report],
    output: str | None = None,
    strict: bool = False,
    lateness: str | None = None,
) -> DataFrame:
    """Incrementally update reports from a stream of lines and return ``(report, week, key, total, rank)``.

    Each micro-batch is aggregated as a static DataFrame, so keys can come from joins, e.g. with a watchlist
    of any size. The updated totals and the batch ID are committed atomically, making retries idempotent.

    By default late events are always accepted and every week is reported, including the incomplete one. With
    a ``lateness`` such as ``"14 days"``, a week is reported once, and its totals evicted, when delivery time
    reaches the week's end plus that interval. Event dates never close a week. Events delivered for a closed
    week are rejected as ``late``.
    """
    spark = lines_df.sparkSession
    folder = output_folder(spark, output)
    store = TableStore(spark, folder.path("ranked"))
    group_cols = ["report", "week_start", "key"]

    def is_week_closed(*timestamps: Column | str | None) -> Column:
        """Return whether any of the timestamps is at or past the deadline of the row's week."""
        if not lateness:
            return F.lit(False)
        deadline = F.date_add("week_start", DAYS_PER_WEEK).cast(
            "timestamp_ntz"
        ) + F.lit(lateness).cast("interval")
        latest_ts = F.array_max(
            F.array(*(F.lit(ts).cast("timestamp_ntz") for ts in timestamps))
        )
        return (latest_ts >= deadline).eqNullSafe(True)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(batch_df)
        prev_watermark = store.notes.get("clock")
        is_late = is_week_closed(F.col("delivered_at"), prev_watermark)
        on_time_df = parsed_df.filter(~is_late)
        late_df = parsed_df.filter(is_late).select("file_name", "line", F.lit(LATE))
        _quarantine_lines(
            R.find_rejected_lines(on_time_df, reports, strict).union(late_df),
            folder,
            batch_id,
        )

        new_df = R.filter_accepted_entries(
            R.build_report_entries(on_time_df, reports, strict)
        ).select(*group_cols, "weight", F.lit(1))
        totals_df = add_totals(
            store.read("totals", _TOTALS_SCHEMA)
            .filter(~is_week_closed(prev_watermark))
            .union(new_df),
            group_cols,
        )
        totals_df = store.stage("totals", totals_df)
        if lateness:
            latest_delivery = batch_df.agg(
                F.max("delivered_at").cast("string")
            ).first()[0]
            watermark = max(
                filter(None, [prev_watermark, latest_delivery]), default=None
            )
            store.stage_append(
                "ranked",
                R.rank_reports(totals_df.filter(is_week_closed(watermark)), reports),
            )
            store.commit(batch=batch_id, clock=watermark)
        else:
            store.stage("ranked", R.rank_reports(totals_df, reports))
            store.commit(batch=batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.notes.get("batch") != batch_id:
            merge_batch(batch_df, batch_id)
        _write_report_files(store, folder, reports)

    run_to_completion(
        spark,
        create_foreach_batch_writer(
            lines_df, folder, "totals", "append", process_batch
        ),
    )
    return _finalize_reports(store, folder, reports)


def run_stateful_report(
    lines_df: DataFrame,
    report: R.Report,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Incrementally update a report that needs no watchlist, using a windowed aggregation in Spark's state store.

    Late events are never dropped. Returns ``(week, key, total, rank)``.
    """
    spark = lines_df.sparkSession
    folder = output_folder(spark, output)
    store = TableStore(spark, folder.path("ranked"))
    parsed_df = parse_lines(lines_df)
    entries_df = R.filter_accepted_entries(
        R.build_report_entries(parsed_df, [report], strict)
    )
    totals_df = window_totals(
        entries_df.withColumn("event_time", utc_midnight("event_date")), by=["report"]
    )

    def publish_report(batch_df: DataFrame, _batch_id: int) -> None:
        store.stage(
            "ranked",
            R.rank_reports(
                batch_df.withColumn("week_start", to_utc_date("window.start")), [report]
            ),
        )
        store.commit()
        _write_report_files(store, folder, [report])

    run_to_completion(
        spark,
        create_foreach_batch_writer(
            totals_df, folder, "ranked", "complete", publish_report
        ),
        create_append_writer(
            R.find_rejected_lines(parsed_df, [report], strict), folder, "rejected"
        ),
    )
    return _finalize_reports(store, folder, [report]).drop("report")


def stream_weekly_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    reports: Sequence[str] = R.REPORT_NAMES,
    watchlist: WatchlistArgument = None,
    strict: bool = False,
    lateness: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update all nine weekly reports, or the named ones, in a single stream.

    With a ``lateness`` such as ``"14 days"``, a week is reported once, when delivery time reaches its end plus
    that interval, and later events go to ``<output>/rejected``. Returns ``(report, week, key, total, rank)``.
    """
    selected = R.build_standard_reports(
        reports, lambda: load_watchlist(spark, source, watchlist)
    )
    return run_report_stream(
        stream_export_lines(spark, source, files_per_batch),
        selected,
        output,
        strict,
        lateness,
    )


def stream_state_actors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update weekly counts of state and non-state actors. Returns ``(week, key, total, rank)``."""
    lines_df = stream_export_lines(spark, source, files_per_batch)
    return run_stateful_report(lines_df, R.state_actors(), output, strict)


def stream_trending_leaders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    watchlist: WatchlistArgument = None,
    rule: RankingRule = TRENDING_RULE,
    strict: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the weekly report of the most mentioned watchlisted actors.

    Returns ``(week, key, total, rank)``.
    """
    report = R.trending_leaders(load_watchlist(spark, source, watchlist), rule)
    lines_df = stream_export_lines(spark, source, files_per_batch)
    return run_report_stream(lines_df, [report], output, strict).drop("report")


def stream_violence_hotspots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    classes: Sequence[str] = VIOLENT_CLASSES,
    rule: RankingRule = HOTSPOT_RULE,
    strict: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the weekly report of places with the most coverage of violence.

    Returns ``(week, key, total, rank)``.
    """
    lines_df = stream_export_lines(spark, source, files_per_batch)
    return run_stateful_report(
        lines_df, R.violence_hotspots(classes, rule), output, strict
    )


def stream_closed_weeks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deadline_days: int = 14,
    k: int = 5,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish each week's top event codes once, after a fixed delay, from an unbounded feed.

    A week closes when delivery time reaches ``deadline_days`` after its start. Its final result is then written
    and its counts are evicted from state. Events delivered later go to ``<output>/rejected`` as ``late``. Files
    must arrive in delivery order. Returns the published ``(week_start, event_code, total, rank)``.
    """
    if spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy").lower() != "min":
        raise ValueError(
            "closing weeks needs spark.sql.streaming.multipleWatermarkPolicy at its default, min"
        )
    folder = output_folder(spark, output)
    store = TableStore(spark, folder.path("closed_weeks"))
    lines_df = stream_export_lines(spark, source, files_per_batch)
    parsed_df = parse_lines(lines_df)
    delivery_date = F.col("delivered_at").cast("date")
    deadline = F.date_add("week_start", deadline_days)

    # Counts are keyed by their deadline. Spark uses the minimum of the two watermarks, which is
    # always the delivery-time one, so a future-dated event cannot close a week.
    on_time_code = F.when(delivery_date < deadline, F.col("event_code"))
    events_df = parsed_df.select(
        utc_midnight(F.greatest(deadline, delivery_date)), on_time_code
    )
    deliveries_df = lines_df.select(
        utc_midnight(delivery_date), F.lit(None).cast("string")
    )
    events_df, deliveries_df = (
        df.toDF("due", "event_code").withWatermark("due", "0 seconds")
        for df in (events_df, deliveries_df)
    )
    counts_df = (
        events_df.union(deliveries_df)
        .groupBy("due", "event_code")
        .agg(F.count("event_code").alias("total"))
    )

    def publish_weeks(batch_df: DataFrame, batch_id: int) -> None:
        closed_df = batch_df.filter("total > 0").withColumn(
            "week_start", F.date_sub(to_utc_date("due"), deadline_days)
        )
        ranked_df = top_keys(
            closed_df.select("week_start", "event_code", "total"), k, key="event_code"
        )
        if str(batch_id) in store.paths("closed_weeks"):
            # Already published before a restart. The batch must still be consumed for Spark to commit its state.
            ranked_df.write.format("noop").mode("append").save()
        else:
            store.stage("closed_weeks", ranked_df, str(batch_id))
            store.commit()

    reason = F.when(F.col("problem") == BAD_DATE, BAD_DATE).when(
        delivery_date >= deadline, LATE
    )
    rejected_df = parsed_df.select(*lines_df.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    run_to_completion(
        spark,
        create_foreach_batch_writer(
            counts_df, folder, "closed_weeks", "append", publish_weeks
        ),
        create_append_writer(rejected_df, folder, "rejected"),
    )
    return store.read("closed_weeks", _CLOSED_WEEKS_SCHEMA)


def _quarantine_lines(lines_df: DataFrame, folder: Folder, batch_id: int) -> None:
    rejected_folder = Folder(lines_df.sparkSession, folder.path("rejected"))
    if not rejected_folder.exists(f"batch={batch_id}"):
        with rejected_folder.staging() as staging:
            lines_df.write.parquet(rejected_folder.path(f"{staging}/lines"))
            rejected_folder.publish(f"{staging}/lines", f"batch={batch_id}")


def _write_report_files(
    store: TableStore, folder: Folder, reports: Sequence[R.Report]
) -> None:
    weekly_lists_df = collect_weekly_lists(
        store.read("ranked", _RANKED_SCHEMA).coalesce(1), ["report"]
    )
    write_reports(weekly_lists_df, folder, [report.name for report in reports])


def _finalize_reports(
    store: TableStore, folder: Folder, reports: Sequence[R.Report]
) -> DataFrame:
    if not store.paths("ranked"):
        _write_report_files(store, folder, reports)
    return R.with_week_labels(store.read("ranked", _RANKED_SCHEMA))
