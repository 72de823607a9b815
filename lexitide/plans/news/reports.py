"""Batch jobs that build the weekly reports from a full archive.

``source`` is a folder of tab-separated export files, a folder with a ``news_lines`` table, or the
output of ingestion. Each job overwrites ``<output>/<job name>.txt`` and quarantines invalid lines in a
new subfolder of ``<output>/rejected``. With ``strict``, it fails on invalid lines and leaves the
previous report intact. If ``output`` is omitted, it writes to a scratch folder.

Weeks start on Thursday. Single-report jobs return ``(week, key, total, rank)``, ranked by total with
ties broken in code-point order.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.functions.events import VIOLENT_CLASSES
from lexitide.operators import reports as R
from lexitide.operators.trends import (
    HOTSPOT_RULE,
    TRENDING_RULE,
    RankingRule,
    sum_weights,
    collect_weekly_lists,
)
from lexitide.plans.news.inputs import (
    WatchlistArgument,
    load_watchlist,
    read_parsed_lines,
)
from lexitide.sources.reports import read_reports, write_reports
from lexitide.sources.scratch import checkpoint, output_folder


def run_reports(
    parsed_df: DataFrame,
    reports: Sequence[R.Report],
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the given reports in one scan of the parsed lines and return ``(report, week, key, total, rank)``."""
    folder = output_folder(parsed_df.sparkSession, output)
    # Aggregate rejected lines as separate groups to avoid a second scan.
    # Salt them with the partition ID so that a heavily duplicated line doesn't skew a single task.
    salt = F.when(F.col("rejected").isNotNull(), F.spark_partition_id())
    entries_df = R.build_report_entries(parsed_df, reports, strict).withColumn(
        "task", salt
    )
    totals_df = checkpoint(
        sum_weights(entries_df, ["report", "week_start", "key", "rejected", "task"])
    )

    rejected_df = totals_df.filter(F.col("rejected").isNotNull())
    rejected_df.select("rejected.*", F.explode(F.sequence(F.lit(1), "n_events"))).drop(
        "col"
    ).write.parquet(
        folder.path(f"rejected/run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}")
    )
    ranked_df = checkpoint(
        R.rank_reports(R.filter_accepted_entries(totals_df), reports)
    )
    write_reports(
        collect_weekly_lists(ranked_df.coalesce(1), ["report"]),
        folder,
        [report.name for report in reports],
    )
    return R.with_week_labels(ranked_df)


def weekly_reports_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    reports: Sequence[str] = R.REPORT_NAMES,
    watchlist: WatchlistArgument = None,
    strict: bool = False,
) -> DataFrame:
    """Write the named reports (all nine by default) and read their lines back from the output.

    Returns ``(report, week, line)``.
    """
    folder = output_folder(spark, output)
    parsed_df = read_parsed_lines(spark, source)
    selected_reports = R.build_standard_reports(
        reports, lambda: load_watchlist(spark, source, watchlist)
    )
    run_reports(parsed_df, selected_reports, folder.location, strict)
    return read_reports(spark, folder, [report.name for report in selected_reports])


def weekly_state_actors(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Count state and non-state actors per week. Every event contributes two actors, even if unnamed."""
    return _run_single_report(spark, source, R.state_actors(), output, strict)


def trending_leaders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    watchlist: WatchlistArgument = None,
    k: int = TRENDING_RULE.k,
    min_share: float = TRENDING_RULE.min_share,
    strict: bool = False,
) -> DataFrame:
    """Report the most-mentioned watchlisted actors per week.

    For each of an event's first two watchlist matches, its mentions are added to the total for the
    matched actor's full name. Of the top ``k`` totals, those exceeding ``min_share`` of their sum are
    kept. A matched event with a non-integer mention count is rejected.
    """
    report = R.trending_leaders(
        load_watchlist(spark, source, watchlist), RankingRule(k, min_share=min_share)
    )
    return _run_single_report(spark, source, report, output, strict)


def violence_hotspots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    classes: Sequence[str] = VIOLENT_CLASSES,
    k: int = HOTSPOT_RULE.k,
    min_mean: float = HOTSPOT_RULE.min_mean,
    min_share: float = HOTSPOT_RULE.min_share,
    min_total: int = HOTSPOT_RULE.min_total,
    min_top_total: int = HOTSPOT_RULE.min_top_total,
    strict: bool = False,
) -> DataFrame:
    """Report the places that dominate each week's coverage of violence.

    Events are weighted by mention count, defaulting to 1 if it isn't an integer. See
    :class:`lexitide.operators.trends.RankingRule` for the thresholds.
    """
    report = R.violence_hotspots(
        classes, RankingRule(k, min_mean, min_share, min_total, min_top_total)
    )
    return _run_single_report(spark, source, report, output, strict)


def weekly_top_countries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Report each week's most frequent raw country codes across actors and locations."""
    return _run_single_report(spark, source, R.top_countries(k), output, strict)


def weekly_top_event_codes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Report each week's most frequent event codes."""
    return _run_single_report(spark, source, R.top_event_codes(k), output, strict)


def weekly_top_leaders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    watchlist: WatchlistArgument = None,
    k: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Report the watchlist entries with the most exact matches on actor name per week."""
    return _run_single_report(
        spark,
        source,
        R.top_leaders(load_watchlist(spark, source, watchlist), k),
        output,
        strict,
    )


def weekly_violent_events(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Count violent events per week."""
    return _run_single_report(spark, source, R.violent_events(), output, strict)


def weekly_protests(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Count protests per week."""
    return _run_single_report(spark, source, R.protests(), output, strict)


def weekly_violent_actors(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Count rebel, separatist and insurgent actors versus all other actors per week."""
    return _run_single_report(spark, source, R.violent_actors(), output, strict)


def _run_single_report(
    spark: SparkSession, source: str, report: R.Report, output: str | None, strict: bool
) -> DataFrame:
    return run_reports(read_parsed_lines(spark, source), [report], output, strict).drop(
        "report"
    )
