"""Weekly report definitions shared by batch and streaming jobs.

A report defines an event's grouping keys, its weight, and the rule used to rank each week's keys.
Any number of reports share one pass over the lines and one aggregation.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.functions import events as E
from lexitide.functions.dates import week_label
from lexitide.operators.events import BAD_DATE, BAD_MENTIONS, raise_parse_error
from lexitide.operators.trends import (
    HOTSPOT_RULE,
    TRENDING_RULE,
    RankingRule,
    apply_rule,
)
from lexitide.operators.watchlist import Watchlist


@dataclass(frozen=True, eq=False)
class Report:
    """The definition of a weekly report.

    ``keys`` is an array of an event's grouping keys, and ``weight`` is the amount it adds to each;
    an event with keys but a null weight is rejected. ``prepare`` adds any columns that ``keys`` needs.
    """

    name: str
    keys: Column
    rule: RankingRule = RankingRule()
    weight: Column = field(default_factory=lambda: F.lit(1))
    prepare: Callable[[DataFrame], DataFrame] = lambda events: events


def state_actors() -> Report:
    return Report("weekly_state_actors", E.state_actor_keys())


def trending_leaders(watchlist: Watchlist, rule: RankingRule = TRENDING_RULE) -> Report:
    return Report(
        "trending_leaders",
        F.col("hits.name"),
        rule,
        E.mention_weight(),
        watchlist.with_hits,
    )


def violence_hotspots(
    classes: Sequence[str] = E.VIOLENT_CLASSES, rule: RankingRule = HOTSPOT_RULE
) -> Report:
    return Report(
        "violence_hotspots", E.place_keys(classes), rule, E.mention_weight(default=1)
    )


def top_countries(k: int = 5) -> Report:
    return Report("weekly_top_countries", E.country_keys(), RankingRule(k))


def top_event_codes(k: int = 5) -> Report:
    return Report("weekly_top_event_codes", E.event_code_keys(), RankingRule(k))


def top_leaders(watchlist: Watchlist, k: int = 5) -> Report:
    def add_watchlist_flags(events: DataFrame) -> DataFrame:
        return reduce(
            lambda df, name: watchlist.with_listed(df, name, f"{name}_listed"),
            E.ACTOR_NAMES,
            events,
        )

    actor1_keys, actor2_keys = (
        F.array_repeat(name, F.col(f"{name}_listed").cast("int"))
        for name in E.ACTOR_NAMES
    )
    return Report(
        "weekly_top_leaders",
        F.concat(actor1_keys, actor2_keys),
        RankingRule(k),
        prepare=add_watchlist_flags,
    )


def violent_events() -> Report:
    return Report("weekly_violent_events", E.class_keys(E.VIOLENT_CLASSES, "VIOLENT"))


def protests() -> Report:
    return Report("weekly_protests", E.class_keys(E.PROTEST_CLASSES, "PROTEST"))


def violent_actors() -> Report:
    return Report("weekly_violent_actors", E.violent_actor_keys())


_EVENT_REPORT_FACTORIES = {
    "weekly_state_actors": state_actors,
    "violence_hotspots": violence_hotspots,
    "weekly_top_countries": top_countries,
    "weekly_top_event_codes": top_event_codes,
    "weekly_violent_events": violent_events,
    "weekly_protests": protests,
    "weekly_violent_actors": violent_actors,
}
_WATCHLIST_REPORT_FACTORIES = {
    "trending_leaders": trending_leaders,
    "weekly_top_leaders": top_leaders,
}

REPORT_NAMES = (*_EVENT_REPORT_FACTORIES, *_WATCHLIST_REPORT_FACTORIES)


def build_standard_reports(
    names: Sequence[str], load_watchlist: Callable[[], Watchlist]
) -> list[Report]:
    """Build the named reports with their default settings. The watchlist is loaded only if a report needs it."""
    if not names or set(names) - set(REPORT_NAMES):
        raise ValueError(f"choose reports from {REPORT_NAMES}, not {names}")
    get_watchlist = cache(load_watchlist)
    return [
        (
            _EVENT_REPORT_FACTORIES[name]()
            if name in _EVENT_REPORT_FACTORIES
            else _WATCHLIST_REPORT_FACTORIES[name](get_watchlist())
        )
        for name in dict.fromkeys(names)
    ]


def build_report_entries(
    parsed: DataFrame, reports: Sequence[Report], strict: bool = False
) -> DataFrame:
    """Explode parsed lines into ``(report, event_date, week_start, key, weight, rejected)`` entries.

    ``rejected`` is null for valid entries. A line with an invalid date, or an event with a null weight
    for a report, instead produces one row whose ``rejected`` holds ``(file_name, line, reason)``; with
    ``strict`` these fail the job.
    """

    def build_entry(
        name: str, condition: Column, keys: Column, weight: Column
    ) -> Column:
        fields = {
            "report": F.lit(name),
            "keys": F.when(condition, keys),
            "weight": weight.cast("long"),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    all_entries = F.array(
        build_entry(
            BAD_DATE, F.col("problem") == BAD_DATE, F.array(F.lit("")), F.lit(None)
        ),
        *(
            build_entry(
                report.name, F.col("event_date").isNotNull(), report.keys, report.weight
            )
            for report in reports
        ),
    )
    is_rejected = F.col("weight").isNull()
    reason = F.coalesce("problem", F.lit(BAD_MENTIONS))
    entries = (
        reduce(lambda df, report: report.prepare(df), reports, parsed)
        .select(
            "file_name",
            "line",
            "problem",
            "event_date",
            "week_start",
            F.inline(all_entries),
        )
        .withColumn(
            "key",
            F.explode(
                F.when(is_rejected, F.slice("keys", 1, 1)).otherwise(F.col("keys"))
            ),
        )
    )
    if strict:
        # Reference the key so this check isn't pushed below the explode, where events without keys still exist.
        entries = entries.withColumn(
            "weight",
            F.coalesce(
                "weight", F.when(F.col("key").isNotNull(), raise_parse_error(reason))
            ),
        )
    rejected = F.when(
        is_rejected, F.struct("file_name", "line", reason.alias("reason"))
    )
    return entries.select(
        "report",
        "event_date",
        "week_start",
        "key",
        "weight",
        rejected.alias("rejected"),
    )


def filter_accepted_entries(entries: DataFrame) -> DataFrame:
    """Drop rejected rows from the output of :func:`build_report_entries` or its aggregated totals."""
    return entries.filter(F.col("rejected").isNull())


def find_rejected_lines(
    parsed: DataFrame, reports: Sequence[Report], strict: bool = False
) -> DataFrame:
    """Return ``(file_name, line, reason)`` for rejected lines. Valid lines are filtered out before any matching."""
    may_be_rejected = reduce(
        operator.or_,
        (report.weight.isNull() for report in reports),
        F.col("problem") == BAD_DATE,
    )
    entries = build_report_entries(parsed.filter(may_be_rejected), reports, strict)
    return entries.filter(F.col("rejected").isNotNull()).select("rejected.*")


def rank_reports(totals: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Apply each report's ranking rule to its stored totals and return ``(report, week_start, key, total, rank)``."""

    def rank_by_rule(rule: RankingRule) -> DataFrame:
        names = [report.name for report in reports if report.rule == rule]
        return apply_rule(
            totals.filter(F.col("report").isin(names)), rule, ["report", "week_start"]
        )

    rules = dict.fromkeys(report.rule for report in reports)
    return reduce(DataFrame.union, map(rank_by_rule, rules)).select(
        "report", "week_start", "key", "total", "rank"
    )


def with_week_labels(ranked: DataFrame) -> DataFrame:
    """Replace ``week_start`` with a display label and return ``(report, week, key, total, rank)``."""
    return ranked.select(
        "report", week_label("week_start").alias("week"), "key", "total", "rank"
    )
