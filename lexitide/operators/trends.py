"""Aggregations by period and key, and ranking rules that select each period's top keys.

The operators accept any DataFrame with ``key`` and ``weight`` columns; ``by`` lists the columns that identify a period.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitide.functions.dates import week_label
from lexitide.operators.ranking import top_k

WEEK_KEYS = ("week_start",)


@dataclass(frozen=True)
class RankingRule:
    """Thresholds that select the keys reported for a period. All are exclusive and apply in the order below.

    Keys with a mean weight above ``min_mean`` are ranked by total. Each of the top ``k`` is kept if its
    share of the top-k sum exceeds ``min_share``, its total exceeds ``min_total``, and the top-k sum
    exceeds ``min_top_total``. ``None`` disables a threshold.
    """

    k: int = 5
    min_mean: float | None = None
    min_share: float | None = None
    min_total: int | None = None
    min_top_total: int | None = None

    def has_mean(self) -> Column:
        return _exceeds_threshold(F.col("total") / F.col("n_events"), self.min_mean)

    def has_share(self) -> Column:
        return _exceeds_threshold(F.try_divide("total", "top_total"), self.min_share)

    def has_volume(self) -> Column:
        return _exceeds_threshold(F.col("total"), self.min_total) & _exceeds_threshold(
            F.col("top_total"), self.min_top_total
        )


TRENDING_RULE = RankingRule(k=5, min_share=0.05)
HOTSPOT_RULE = RankingRule(
    k=10, min_mean=10 / 3, min_share=0.1, min_total=100, min_top_total=100
)


def sum_weights(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Sum weights into ``(*by, total, n_events)``. Partial aggregation reduces a hot key to one row per task."""
    return df.groupBy(*by).agg(
        F.sum("weight").alias("total"), F.count("*").alias("n_events")
    )


def add_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge separately computed results of :func:`sum_weights`."""
    return totals.groupBy(*by).agg(
        F.sum("total").alias("total"), F.sum("n_events").alias("n_events")
    )


def window_totals(
    events: DataFrame, duration: str = "7 days", by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a batch or stream into ``(*by, window, key, total, n_events)`` over tumbling ``event_time`` windows.

    Windows are aligned to the Unix epoch (1970-01-01), so seven-day windows start on a Thursday.
    """
    return sum_weights(events, [*by, F.window("event_time", duration), "key"])


def top_keys(
    totals: DataFrame, k: int, by: Sequence[str] = WEEK_KEYS, key: str = "key"
) -> DataFrame:
    """Return each period's ``k`` largest totals with their ``rank``, breaking ties by ascending key."""
    return top_k(totals, by, [F.desc("total"), key], k)


def select_candidates(
    totals: DataFrame,
    rule: RankingRule,
    by: Sequence[str] = WEEK_KEYS,
    key: str = "key",
) -> DataFrame:
    """Return the rule's top keys before its share and volume filters, with ``rank`` and their sum as ``top_total``."""
    ranked = top_keys(totals.filter(rule.has_mean()), rule.k, by, key)
    return ranked.withColumn("top_total", F.sum("total").over(Window.partitionBy(*by)))


def apply_rule(
    totals: DataFrame,
    rule: RankingRule,
    by: Sequence[str] = WEEK_KEYS,
    key: str = "key",
) -> DataFrame:
    """Return the totals that pass all of the rule's filters, with ``rank`` and ``top_total``."""
    return select_candidates(totals, rule, by, key).filter(
        rule.has_share() & rule.has_volume()
    )


def collect_weekly_lists(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, week_start, items, week)`` with each week's ``(key, total)`` items in rank order and its label."""
    items = F.sort_array(
        F.collect_list(F.struct("rank", F.struct("key", "total").alias("item")))
    )
    return ranked.groupBy(*by, "week_start").agg(
        items["item"].alias("items"), week_label("week_start").alias("week")
    )


def _exceeds_threshold(value: Column, threshold: float | None) -> Column:
    return F.lit(True) if threshold is None else value > threshold
