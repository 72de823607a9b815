"""Shared input readers for the news jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators.events import parse_lines
from lexitide.operators.watchlist import Watchlist
from lexitide.sources.event_table import has_event_table, read_ingested
from lexitide.sources.exports import read_export_lines
from lexitide.sources.tables import read_table

WatchlistArgument = Watchlist | Sequence[str] | None


def read_parsed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read parsed lines from export files, a ``news_lines`` table, or an ingested event table."""
    if has_event_table(spark, source):
        return read_ingested(spark, source)
    return parse_lines(read_export_lines(spark, source))


def read_events(spark: SparkSession, source: str) -> DataFrame:
    """Read events from a source, skipping lines without a valid event date."""
    return read_parsed_lines(spark, source).filter(F.col("event_date").isNotNull())


def load_watchlist(
    spark: SparkSession, source: str, watchlist: WatchlistArgument = None
) -> Watchlist:
    """Return the given watchlist or names as a ``Watchlist``, defaulting to the source's ``watchlist`` table."""
    if watchlist is None:
        return Watchlist(read_table(spark, source, "watchlist"))
    if isinstance(watchlist, str):
        raise TypeError("the watchlist must be a sequence of names, not one string")
    return (
        watchlist
        if isinstance(watchlist, Watchlist)
        else Watchlist.of_names(spark, watchlist)
    )
