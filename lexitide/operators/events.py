"""Parse raw export lines into events.

A line is tab-separated, without quoting. It is an event if its date field is a valid ``yyyyMMdd``
date. Text fields are lower-cased but not trimmed, and default to the empty string when missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.functions.dates import parse_day, week_start
from lexitide.functions.events import VIOLENT_CLASSES, in_classes, mention_weight
from lexitide.functions.values import parse_int
from lexitide.operators.columns import with_column_no_pushdown
from lexitide.operators.ranking import top_k

# Zero-based field indices.
DATE_FIELD = 1
MENTIONS_FIELD = 31
LATITUDE_FIELD, LONGITUDE_FIELD = 53, 54
TEXT_FIELDS = {
    "event_id": 0,
    "actor1_code": 5,
    "actor1_name": 6,
    "actor1_country": 7,
    "actor2_code": 15,
    "actor2_name": 16,
    "actor2_country": 17,
    "event_code": 26,
    "root_code": 28,
    "location": 50,
    "location_country": 51,
    "link": 57,
}

BLANK = "blank"
BAD_DATE = "bad_date"
BAD_MENTIONS = "bad_mentions"


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add the typed fields to every line, with ``week_start``, ``n_fields`` and ``problem``.

    ``problem`` is null for a valid event, ``blank`` for a line with fewer than two fields once trailing tabs
    are removed, and otherwise ``bad_date``. With ``strict``, a bad date fails the job instead.
    """
    event_date = parse_day(F.col("date_text"))
    has_fields = F.col("line").rlike(r"\t[^\t]")
    if strict:
        event_date = F.coalesce(
            event_date, F.when(has_fields, raise_parse_error(F.lit(BAD_DATE)))
        )
    # Parse the date from the leading fields only, so that lines dropped by a date filter are never fully split.
    leading_fields = F.split(F.substring_index("line", "\t", DATE_FIELD + 1), "\t")
    dated_df = with_column_no_pushdown(
        lines.withColumn("date_text", F.get(leading_fields, DATE_FIELD)),
        "event_date",
        event_date,
    )
    split_df = with_column_no_pushdown(dated_df, "fields", F.split("line", "\t"))
    return split_df.select(
        *lines.columns,
        "event_date",
        week_start("event_date").alias("week_start"),
        *(
            F.expr(f"lower(coalesce(get(fields, {index}), '')) AS {name}")
            for name, index in TEXT_FIELDS.items()
        ),
        parse_int(F.get("fields", MENTIONS_FIELD)).alias("mentions"),
        F.size("fields").alias("n_fields"),
        F.when(
            F.col("event_date").isNull(), F.when(has_fields, BAD_DATE).otherwise(BLANK)
        ).alias("problem"),
    )


def to_events(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines and keep only valid events, without deduplicating."""
    return (
        parse_lines(lines, strict)
        .filter(F.col("event_date").isNotNull())
        .drop("problem")
    )


def raise_parse_error(reason: Column) -> Column:
    """Return an expression that fails the job with the reason, file name and offending line."""
    return F.raise_error(F.format_string("%s in %s: %s", reason, "file_name", "line"))


def get_located_events(
    events: DataFrame, classes: Sequence[str] = VIOLENT_CLASSES
) -> DataFrame:
    """Keep events of the given classes that have a location, adding ``place`` and ``weight`` (mentions, default 1)."""
    return events.filter(in_classes(classes) & (F.col("location") != "")).withColumns(
        {"place": F.col("location"), "weight": mention_weight(default=1)}
    )


def get_latest_versions(versions: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the latest ``delivered_at``, then the greatest lower-cased ``line``."""
    return top_k(
        versions,
        ["event_id"],
        [F.desc("delivered_at"), F.lower("line").desc(), *tie_breakers],
        1,
    ).drop("rank")


def explode_named_actors(events: DataFrame) -> DataFrame:
    """Explode each event's two actor names into a ``name`` column, dropping empty names."""
    return events.withColumn(
        "name", F.explode(F.array("actor1_name", "actor2_name"))
    ).filter(F.col("name") != "")


def build_actor_edges(events: DataFrame) -> DataFrame:
    """Return the events between two distinct named actors as edges from ``src`` to ``dst``."""
    edges = events.withColumnsRenamed({"actor1_name": "src", "actor2_name": "dst"})
    return edges.filter("src != '' AND dst != '' AND src != dst")
