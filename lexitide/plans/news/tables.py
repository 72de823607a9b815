"""Tables that are updated incrementally as deliveries arrive.

The ``merge_*`` functions apply one batch of lines to a :class:`lexitide.sources.store.TableStore`. The
jobs replay an entire source through them, split into batches at the given ``cutoffs``.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexitide.operators.events import BLANK, get_latest_versions, parse_lines, to_events
from lexitide.operators.ledger import stage_new_entries
from lexitide.operators.ranking import top_k
from lexitide.operators.trends import add_totals
from lexitide.plans.news.places import weekly_violence
from lexitide.sources import event_table
from lexitide.sources.exports import read_export_lines, stream_export_lines
from lexitide.sources.scratch import checkpoint, output_folder
from lexitide.sources.store import TableStore
from lexitide.sources.tables import has_table
from lexitide.streaming.running import create_append_writer, run_to_completion

_LATEST_EVENTS_SCHEMA = "event_id STRING, event_date DATE, root_code STRING, location STRING, mentions INT, delivered_on DATE"
_WEEKLY_TOTALS_SCHEMA = "week_start DATE, place STRING, total BIGINT, n_events BIGINT"

_ID_BUCKETS = 256
_ID_DIGITS_PER_RANGE = 6


def news_event_ingest(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest export files into a typed event table partitioned by week, and return its events.

    Blank lines are dropped. Lines with an invalid date are quarantined unchanged, or fail the job with
    ``strict``. Each file is ingested exactly once, so a rerun only adds new files, even after a
    failure. ``output`` can then be the source for reports and analyses, which read only the columns
    they need instead of parsing text; see also :mod:`lexitide.sources.event_table`.
    """
    folder = output_folder(spark, output)
    parsed_df = parse_lines(stream_export_lines(spark, source), strict).filter(
        ~F.col("problem").eqNullSafe(BLANK)
    )
    is_event = F.col("problem").isNull()
    output_df = (
        parsed_df.withColumn(
            "line", F.when(~is_event | F.col("mentions").isNull(), F.col("line"))
        )
        .withColumn(
            "status",
            F.when(is_event, event_table.EVENT).otherwise(event_table.QUARANTINED),
        )
        .select(*event_table.STORED_COLUMNS)
        # Rebalance to write small weekly partitions as one file and split large ones across tasks.
        .hint("rebalance", "status", "week_start")
    )
    run_to_completion(
        spark,
        create_append_writer(output_df, folder, event_table.TABLE).partitionBy(
            "status", "week_start"
        ),
    )
    return event_table.read_event_table(spark, folder.location)


def news_event_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[str] = ("2024-02-01",),
) -> DataFrame:
    """Upsert the latest version of each event as redelivered files and corrections arrive.

    Returns the stored ``(event_id, event_date, root_code, location, mentions, delivered_on)``.
    """
    store = TableStore(spark, output_folder(spark, output).location)
    for batch_df in _split_into_batches(read_export_lines(spark, source), cutoffs):
        merge_latest_events(store, batch_df)
    return store.read("latest_events", _LATEST_EVENTS_SCHEMA)


def merge_latest_events(store: TableStore, lines: DataFrame) -> None:
    """Upsert events by ID, skipping those without one.

    The latest delivery takes precedence, with ties broken by the greatest lowercased line, so merges
    are idempotent and order-independent. Raw lines are only needed as a tiebreaker. They are stored in
    a separate append-only table, so a merge rewrites only the few typed columns of the stored events.
    A batch with no inserts or updates leaves all tables unchanged.
    """
    columns = [*StructType.fromDDL(_LATEST_EVENTS_SCHEMA).names, "delivered_at"]
    lines = lines.withColumn("delivered_on", F.col("delivered_at").cast("date"))
    incoming_df = (
        to_events(lines).filter(F.col("event_id") != "").select(*columns, "line")
    )
    # Only lines in this batch's delivery date range can tie with it; Parquet statistics prune the rest.
    date_range = lines.agg(F.min("delivered_on"), F.max("delivered_on")).first()
    existing_df = store.read("winning_lines", incoming_df.schema).filter(
        F.col("delivered_on").between(*date_range)
    )
    candidates_df = incoming_df.withColumn("is_new", F.lit(True)).union(
        existing_df.withColumn("is_new", F.lit(False))
    )
    updates_df = store.stage_append(
        "winning_lines",
        get_latest_versions(candidates_df, "is_new").filter("is_new").drop("is_new"),
    )
    if updates_df.isEmpty():
        store.discard()
        return

    def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return top_k(df, keys, [F.desc("delivered_at"), F.desc("load_no")], 1).drop(
            "rank"
        )

    # IDs are sequential, so bucketing by ID range lets a batch of new events rewrite only a few
    # buckets. Unlike its date, an event's bucket never changes.
    id_range = F.left("event_id", F.length("event_id") - _ID_DIGITS_PER_RANGE)
    bucket = F.pmod(F.xxhash64(id_range), F.lit(_ID_BUCKETS))
    typed_updates_df = updates_df.select(
        *columns, F.lit(store.version).alias("load_no")
    )
    store.stage_merge(
        "latest_events", typed_updates_df, bucket, ["event_id"], get_latest_records
    )
    store.commit()


def weekly_totals_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[str] = ("2024-02-01", "2024-04-01"),
) -> DataFrame:
    """Merge deliveries into the stored weekly violence totals, so late-arriving events update past weeks.

    Returns the stored ``(week_start, place, total, n_events)``.
    """
    store = TableStore(spark, output_folder(spark, output).location)
    for batch_df in _split_into_batches(read_export_lines(spark, source), cutoffs):
        merge_weekly_totals(
            store, batch_df, times_are_recorded=has_table(spark, source, "news_lines")
        )
    return store.read("weekly_totals", _WEEKLY_TOTALS_SCHEMA)


def merge_weekly_totals(
    store: TableStore, lines: DataFrame, times_are_recorded: bool = False
) -> None:
    """Merge a batch of complete deliveries into the affected weeks, skipping those already processed.

    Deliveries are deduplicated by file name and content fingerprint, because touching or copying a file
    changes its modification time. If ``times_are_recorded`` is set, as for a table source, the delivery
    timestamp is also part of the deduplication key.
    """
    delivery_keys = ["file_name", "delivered_at"]
    deliveries_df = lines.groupBy(*delivery_keys).agg(
        F.sum(F.xxhash64("line").cast("decimal(28, 0)")).alias("fingerprint")
    )
    dedup_keys = (
        [*delivery_keys, "fingerprint"]
        if times_are_recorded
        else ["file_name", "fingerprint"]
    )
    if new_deliveries := stage_new_entries(
        store, "counted_deliveries", deliveries_df, dedup_keys
    ):
        totals_df = checkpoint(
            weekly_violence(
                to_events(new_deliveries.join_to(lines, delivery_keys, "left_semi"))
            )
        )
        store.stage_merge(
            "weekly_totals",
            totals_df,
            F.col("week_start"),
            ["week_start", "place"],
            add_totals,
        )
        store.commit()


def _split_into_batches(
    lines: DataFrame, cutoffs: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield batches of the lines delivered before, between and after the cutoffs."""
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch_df = lines
        if start:
            batch_df = batch_df.filter(
                F.col("delivered_at") >= F.lit(start).cast("timestamp_ntz")
            )
        if end:
            batch_df = batch_df.filter(
                F.col("delivered_at") < F.lit(end).cast("timestamp_ntz")
            )
        yield batch_df
