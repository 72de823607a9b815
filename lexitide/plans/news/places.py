"""Violence and protest trends by place.

Events are pre-aggregated by place and day or week, so a place's window partition has one row per date
regardless of event volume. Weeks start on Thursday; ties are broken in ascending lexicographic order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.functions.dates import DAYS_PER_WEEK
from lexitide.functions.events import (
    ACTOR_NAMES,
    PROTEST_CLASSES,
    VIOLENT_CLASSES,
    in_classes,
    mention_weight,
)
from lexitide.operators.events import (
    LATITUDE_FIELD,
    LONGITUDE_FIELD,
    get_latest_versions,
    get_located_events,
    to_events,
)
from lexitide.operators.joins import skew_safe_join, with_group_totals
from lexitide.operators.ranking import top_k
from lexitide.operators.trends import (
    HOTSPOT_RULE,
    RankingRule,
    apply_rule,
    select_candidates,
    sum_weights,
    top_keys,
)
from lexitide.operators.zones import with_zone
from lexitide.plans.news.inputs import read_events
from lexitide.sources.exports import read_export_lines
from lexitide.sources.scratch import checkpoint


def weekly_violence(events: DataFrame) -> DataFrame:
    """Aggregate violent events with a known place into ``(week_start, place, total, n_events)``."""
    return sum_weights(get_located_events(events), ["week_start", "place"])


def weekly_leading_place(
    spark: SparkSession, source: str, min_mean: float = HOTSPOT_RULE.min_mean
) -> DataFrame:
    """Find each week's top place by mentions of violent events, with no share or volume threshold.

    Only places with more than ``min_mean`` mentions per event are eligible. Returns
    ``(week_start, place, total)``.
    """
    top_places = apply_rule(
        weekly_violence(read_events(spark, source)),
        RankingRule(1, min_mean),
        key="place",
    )
    return top_places.select("week_start", "place", "total")


def hotspot_candidates(
    spark: SparkSession, source: str, rule: RankingRule = HOTSPOT_RULE
) -> DataFrame:
    """List each place's weekly violence totals with the first hotspot criterion it failed, if any.

    Returns ``(week_start, place, total, n_events, outcome)``. The outcome is ``low_mean``,
    ``outside_top``, ``low_share``, ``low_volume`` or ``hotspot``.
    """
    totals = checkpoint(weekly_violence(read_events(spark, source)))
    candidate_outcome = (
        F.when(~rule.has_share(), "low_share")
        .when(~rule.has_volume(), "low_volume")
        .otherwise("hotspot")
    )
    candidates = select_candidates(totals, rule, key="place").select(
        "week_start", "place", candidate_outcome.alias("verdict")
    )
    outcome = F.coalesce(
        "verdict", F.when(rule.has_mean(), "outside_top").otherwise("low_mean")
    )
    return totals.join(candidates, ["week_start", "place"], "left").select(
        *totals.columns, outcome.alias("outcome")
    )


def hotspot_revisions(
    spark: SparkSession,
    source: str,
    deadline_days: int = 14,
    rule: RankingRule = HOTSPOT_RULE,
) -> DataFrame:
    """Compare each week's initial and final hotspot reports to show the effect of late-arriving events.

    The initial report uses the lines delivered within ``deadline_days`` of the week's start. Returns
    ``(week_start, place, first_total, final_total)``; a total is null where the place is not a hotspot.
    """
    is_on_time = F.col("delivered_at").cast("date") < F.date_add(
        "week_start", deadline_days
    )
    report_versions = F.when(
        is_on_time, F.lit(["first_total", "final_total"])
    ).otherwise(F.lit(["final_total"]))
    events = get_located_events(read_events(spark, source)).withColumn(
        "edition", F.explode(report_versions)
    )
    return _compare_hotspot_versions(events, ["first_total", "final_total"], rule)


def hotspot_corrections(
    spark: SparkSession, source: str, rule: RankingRule = HOTSPOT_RULE
) -> DataFrame:
    """Compare the raw and deduplicated hotspot reports to show the effect of duplicates and corrections.

    The corrected report uses the latest version of each event ID, plus all events without an ID.
    Returns ``(week_start, place, raw_total, corrected_total)``; a total is null where the place is not a hotspot.
    """
    events = to_events(read_export_lines(spark, source))
    has_id = F.col("event_id") != ""
    # A correction may change an event's class, so deduplicate before filtering to violent events.
    latest_events = get_latest_versions(events.filter(has_id)).withColumn(
        "edition", F.lit("corrected_total")
    )
    report_versions = F.when(has_id, F.lit(["raw_total"])).otherwise(
        F.lit(["raw_total", "corrected_total"])
    )
    combined_events = events.withColumn(
        "edition", F.explode(report_versions)
    ).unionByName(latest_events)
    return _compare_hotspot_versions(
        get_located_events(combined_events), ["raw_total", "corrected_total"], rule
    )


def hotspot_top_actors(
    spark: SparkSession, source: str, k: int = 3, rule: RankingRule = HOTSPOT_RULE
) -> DataFrame:
    """List the top ``k`` actors in each hotspot by mentions of violent events.

    An event's weight counts once per distinct actor name. Returns
    ``(week_start, place, name, total, n_events, rank)``.
    """
    names = F.array_remove(F.array_distinct(F.array(*ACTOR_NAMES)), "")
    # Also count every event under a null name to compute place-level totals in the same pass.
    events = get_located_events(read_events(spark, source)).withColumn(
        "name", F.explode(F.array_append(names, None))
    )
    totals = checkpoint(sum_weights(events, ["week_start", "place", "name"]))
    hotspots = apply_rule(totals.filter("name IS NULL"), rule, key="place").select(
        "week_start", "place"
    )
    actors = skew_safe_join(
        totals.filter("name IS NOT NULL"),
        hotspots,
        ["week_start", "place"],
        "left_semi",
        stored=True,
    )
    return top_keys(actors, k, ["week_start", "place"], "name")


def hotspot_streaks(
    spark: SparkSession, source: str, rule: RankingRule = HOTSPOT_RULE
) -> DataFrame:
    """Find each place's runs of consecutive hotspot weeks, to distinguish sustained crises from brief ones.

    Returns ``(place, first_week, last_week, n_weeks, run_total)``.
    """
    hotspots = apply_rule(
        weekly_violence(read_events(spark, source)), rule, key="place"
    )
    # Gaps and islands: the week minus its row number is constant within a run of consecutive weeks.
    row_number = F.row_number().over(Window.partitionBy("place").orderBy("week_start"))
    return (
        hotspots.withColumn(
            "run", F.unix_date("week_start") - row_number * DAYS_PER_WEEK
        )
        .groupBy("place", "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("n_weeks"),
            F.sum("total").alias("run_total"),
        )
        .drop("run")
    )


def violence_zones(spark: SparkSession, source: str, max_km: float = 100) -> DataFrame:
    """Cluster each week's violent event sites into zones, to reveal crises that span multiple place names.

    Sites are the distinct coordinates of violent events, and sites within ``max_km`` are merged transitively.
    Returns ``(week_start, rank, latitude, longitude, n_sites, n_events, total)``, ranked by
    ``total`` mentions; the coordinates are those of the zone's southernmost, then westernmost, site.
    """

    def parse_coordinate(field_index: int, max_degrees: int) -> Column:
        text = F.get(F.split("line", "\t"), field_index)
        value = text.try_cast("double")
        return F.when(
            text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z") & (F.abs(value) <= max_degrees),
            value,
        )

    events = to_events(read_export_lines(spark, source)).filter(
        in_classes(VIOLENT_CLASSES)
    )
    event_coordinates = events.select(
        "week_start",
        parse_coordinate(LATITUDE_FIELD, 90).alias("latitude"),
        parse_coordinate(LONGITUDE_FIELD, 180).alias("longitude"),
        mention_weight(default=1).alias("weight"),
    )
    sites = sum_weights(
        event_coordinates.dropna(), ["week_start", "latitude", "longitude"]
    )
    zones = (
        with_zone(sites, "week_start", max_km)
        .groupBy("week_start", "zone")
        .agg(
            F.min(F.struct("latitude", "longitude")).alias("least"),
            F.count("*").alias("n_sites"),
            *(F.sum(name).alias(name) for name in ("n_events", "total")),
        )
    )
    # Zones are more than max_km apart, so the Earth's surface area bounds each week's window partition size.
    rank = F.row_number().over(
        Window.partitionBy("week_start").orderBy(F.desc("total"), "least")
    )
    return zones.select(
        "week_start", rank.alias("rank"), "least.*", "n_sites", "n_events", "total"
    )


def violence_spikes(
    spark: SparkSession,
    source: str,
    baseline_weeks: int = 4,
    min_events: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Detect spikes in violent events relative to each place's rolling baseline, including outside hotspots.

    ``baseline`` is the mean count over the preceding ``baseline_weeks`` weeks, including weeks with no events.
    Returns ``(week_start, place, n_events, baseline)`` where the count exceeds ``factor`` times the baseline.
    """
    baseline_window = (
        Window.partitionBy("place")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-baseline_weeks * DAYS_PER_WEEK, -1)
    )
    return (
        weekly_violence(read_events(spark, source))
        .withColumn(
            "n_before", F.coalesce(F.sum("n_events").over(baseline_window), F.lit(0))
        )
        .filter(
            (F.col("n_events") >= min_events)
            & (F.col("n_events") * baseline_weeks > F.col("n_before") * factor)
        )
        .select(
            "week_start",
            "place",
            "n_events",
            (F.col("n_before") / baseline_weeks).alias("baseline"),
        )
    )


def protest_escalation(
    spark: SparkSession, source: str, within_days: int = 7
) -> DataFrame:
    """Report whether and how soon violence followed each protest date at the same place.

    Same-day violence is excluded. Returns
    ``(place, protest_date, n_protests, n_violent, days_to_violence)``.
    """
    daily_counts = (
        get_located_events(
            read_events(spark, source), PROTEST_CLASSES + VIOLENT_CLASSES
        )
        .groupBy("place", "event_date")
        .agg(
            F.count_if(in_classes(PROTEST_CLASSES)).alias("n_protests"),
            F.count_if(in_classes(VIOLENT_CLASSES)).alias("n_violent"),
        )
    )
    lookahead_window = (
        Window.partitionBy("place")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1, within_days)
    )
    first_violence_date = F.min(
        F.when(F.col("n_violent") > 0, F.col("event_date"))
    ).over(lookahead_window)
    return daily_counts.select(
        "place",
        F.col("event_date").alias("protest_date"),
        "n_protests",
        F.coalesce(F.sum("n_violent").over(lookahead_window), F.lit(0)).alias(
            "n_violent"
        ),
        F.datediff(first_violence_date, "event_date").alias("days_to_violence"),
    ).filter(F.col("n_protests") > 0)


def event_class_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count transitions between a place's dominant event classes on consecutive days.

    The dominant class is the one with the most events. Returns ``(from_class, to_class, n, probability)``.
    """
    counts = (
        read_events(spark, source)
        .filter("location != '' AND root_code != ''")
        .groupBy("location", "event_date", "root_code")
        .count()
    )
    dominant_classes = top_k(
        counts, ["location", "event_date"], [F.desc("count"), "root_code"], 1
    )
    location_window = Window.partitionBy("location").orderBy("event_date")
    is_next_day = (
        F.datediff(F.lead("event_date").over(location_window), "event_date") == 1
    )
    transitions = (
        dominant_classes.select(
            F.col("root_code").alias("from_class"),
            F.when(is_next_day, F.lead("root_code").over(location_window)).alias(
                "to_class"
            ),
        )
        .filter(F.col("to_class").isNotNull())
        .groupBy("from_class", "to_class")
        .agg(F.count("*").alias("n"))
    )
    return with_group_totals(
        checkpoint(transitions), ["from_class"], total=F.sum("n")
    ).select(
        "from_class",
        "to_class",
        "n",
        (F.col("n") / F.col("total")).alias("probability"),
    )


def _compare_hotspot_versions(
    events: DataFrame, report_versions: list[str], rule: RankingRule
) -> DataFrame:
    """Compute hotspots per ``edition`` of located events and pivot the totals to one column per report version."""
    totals = sum_weights(events, ["edition", "week_start", "place"])
    hotspots = apply_rule(totals, rule, ["edition", "week_start"], "place")
    return (
        hotspots.groupBy("week_start", "place")
        .pivot("edition", report_versions)
        .max("total")
    )
