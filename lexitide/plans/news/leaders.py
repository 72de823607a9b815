"""Diagnostics and variants of the leader reports.

``watchlist`` is a sequence of names and defaults to the source's ``watchlist`` table. Weeks start on
Thursday; ties are broken in ascending lexicographic order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.functions.dates import DAYS_PER_WEEK
from lexitide.functions.events import ACTOR_NAMES, mention_weight
from lexitide.operators.events import explode_named_actors
from lexitide.operators.ranking import rank_within_groups
from lexitide.operators.trends import (
    TRENDING_RULE,
    RankingRule,
    apply_rule,
    sum_weights,
)
from lexitide.operators.watchlist import BLOCKING_TEXT
from lexitide.plans.news.inputs import WatchlistArgument, load_watchlist, read_events
from lexitide.sources.scratch import checkpoint


def watchlist_hits(
    spark: SparkSession, source: str, watchlist: WatchlistArgument = None
) -> DataFrame:
    """List the first two watchlist matches per event, with the matching entry and actor.

    Returns ``(event_id, event_date, hit_no, entry_no, side, name)``.
    """
    events = read_events(spark, source).select("event_id", "event_date", *ACTOR_NAMES)
    return (
        load_watchlist(spark, source, watchlist)
        .with_hits(events)
        .select(
            "event_id", "event_date", F.posexplode_outer("hits").alias("index", "hit")
        )
        .filter(F.col("index").isNotNull())
        .select("event_id", "event_date", (F.col("index") + 1).alias("hit_no"), "hit.*")
    )


def watchlist_entry_audit(
    spark: SparkSession, source: str, watchlist: WatchlistArgument = None
) -> DataFrame:
    """Find watchlist entries that never match, are blocked, or mostly produce false positives.

    Returns one row per ``(entry_no, entry)``. ``n_exact``, ``n_contained`` and ``n_blocked`` count actor
    occurrences with an exact match, a substring match and a blocked substring match. ``n_names`` counts the
    distinct names that contain the entry, and ``top_name`` is the most frequent of them.
    """
    watchlist = load_watchlist(spark, source, watchlist)
    name_counts = (
        explode_named_actors(read_events(spark, source)).groupBy("name").count()
    )
    count_conditions = {
        "n_exact": F.col("name") == F.col("entry"),
        "n_contained": F.lit(True),
        "n_blocked": F.col("name").contains(BLOCKING_TEXT),
    }
    match_stats = (
        watchlist.with_entries(name_counts, F.col("name"), "entries")
        .select("name", "count", F.inline_outer("entries"))
        .groupBy("entry_no")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(column)
                for column, condition in count_conditions.items()
            ),
            F.count("*").alias("n_names"),
            F.min_by("name", F.struct(-F.col("count"), "name")).alias("top_name"),
        )
    )
    return watchlist.entries.join(match_stats, "entry_no", "left").fillna(
        0, [*count_conditions, "n_names"]
    )


def trending_leaders_whole_word(
    spark: SparkSession,
    source: str,
    watchlist: WatchlistArgument = None,
    k: int = TRENDING_RULE.k,
    min_share: float = TRENDING_RULE.min_share,
) -> DataFrame:
    """Report trending leaders using whole-word matching, grouping name variants by watchlist entry.

    An event's mentions count once for each distinct entry that matches either actor name;
    events without integer mentions are skipped. Returns ``(week_start, entry, total, rank)``.
    """
    watchlist = load_watchlist(spark, source, watchlist)
    events = read_events(spark, source).select(
        "week_start", *ACTOR_NAMES, mention_weight().alias("weight")
    )
    events = events.filter(F.col("weight").isNotNull())
    for name_col in ACTOR_NAMES:
        events = watchlist.with_entries(
            events, F.col(name_col), f"in_{name_col}", whole_word=True
        )
    matches = events.withColumn(
        "entry",
        F.explode(F.array_union(*(f"in_{name_col}.entry" for name_col in ACTOR_NAMES))),
    )
    ranked = apply_rule(
        sum_weights(matches, ["week_start", "entry"]),
        RankingRule(k, min_share=min_share),
        key="entry",
    )
    return ranked.select("week_start", "entry", "total", "rank")


def leader_rank_changes(
    spark: SparkSession, source: str, watchlist: WatchlistArgument = None, k: int = 5
) -> DataFrame:
    """Report each week's top ``k`` leaders by occurrence count, with their previous week's count and rank.

    Returns ``(week_start, name, total, rank, previous_total, previous_rank)``. The previous rank may exceed
    ``k``; a leader absent from the previous week has a ``previous_total`` of 0 and a null ``previous_rank``.
    """
    totals = (
        read_events(spark, source)
        .select("week_start", F.explode(F.array(*ACTOR_NAMES)).alias("name"))
        .groupBy("week_start", "name")
        .agg(F.count("*").alias("total"))
    )
    totals = (
        load_watchlist(spark, source, watchlist)
        .with_listed(totals, "name", "listed")
        .filter("listed")
    )
    ranked = rank_within_groups(
        totals.drop("listed"), ["week_start"], [F.desc("total"), "name"]
    )
    ranked = checkpoint(ranked.withColumn("rank", F.col("rank").cast("int")))
    previous_week = ranked.withColumn(
        "week_start", F.date_add("week_start", DAYS_PER_WEEK)
    ).withColumnsRenamed({"total": "previous_total", "rank": "previous_rank"})
    return (
        ranked.filter(F.col("rank") <= k)
        .join(previous_week, ["week_start", "name"], "left")
        .fillna({"previous_total": 0})
    )
