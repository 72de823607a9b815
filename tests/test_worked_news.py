"""Tests for the news jobs on small inputs with hand-computed results. Malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from lexitide import jobs
from tests.support import event_line, rows, write_tables

WEEK = date(2024, 1, 4)
NEXT_WEEK = date(2024, 1, 11)
DAY = "20240109"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on lines from one file. Delivery time defaults to 2024-01-10; pass ``(time, line)`` to override it."""

    def run_job(job, *lines, **tables):
        timestamped_lines = (
            line if isinstance(line, tuple) else ("2024-01-10", line) for line in lines
        )
        news_rows = [
            ("a.tsv", datetime.fromisoformat(time), line)
            for time, line in timestamped_lines
        ]
        return rows(job(spark, write_tables(tmp_path, news_lines=news_rows, **tables)))

    return run_job


def violence(place, mentions=1, day=DAY, **fields):
    return event_line(day, root="19", place=place, mentions=mentions, **fields)


def test_leading_place_requires_mean_strictly_above_ten_thirds(run):
    lines = [violence("a", mentions) for mentions in (3, 3, 4)] + [
        violence("c", 4),
        violence("B", 4),
    ]
    assert run(jobs.weekly_leading_place, *lines) == [(WEEK, "b", 4)]


def test_hotspot_candidates_are_labeled_with_first_failed_check(run):
    totals = {
        "a": 101,
        "b": 100,
        "c": 26,
        "d": 9,
        **dict.fromkeys("efghijk", 4),
        "l": 3,
    }
    outcomes = ["hotspot", "low_volume", *["low_share"] * 8, "outside_top", "low_mean"]
    assert run(jobs.hotspot_candidates, *map(violence, totals, totals.values())) == [
        (WEEK, place, total, 1, outcome)
        for (place, total), outcome in zip(totals.items(), outcomes)
    ]


def test_delivery_exactly_at_cutoff_is_excluded_from_initial_report(run):
    before_cutoff = ("2024-01-17T23:59:59", violence("a", 150))
    at_cutoff = [("2024-01-18", violence(place, 2000)) for place in "bc"]
    assert run(
        jobs.hotspot_revisions, before_cutoff, violence("c", 200), *at_cutoff
    ) == [
        (WEEK, "a", 150, None),
        (WEEK, "b", None, 2000),
        (WEEK, "c", 200, 2200),
    ]


def test_corrected_hotspots_count_the_latest_version_and_all_events_without_id(run):
    lines = (
        [violence("a", 60, id=1)] * 2
        + [violence("b", 60)] * 2
        + [violence("c", 300, id=2)]
    )
    assert run(
        jobs.hotspot_corrections, *lines, ("2024-01-11", violence("c", 110, id=2))
    ) == [
        (WEEK, "a", 120, None),
        (WEEK, "b", 120, 120),
        (WEEK, "c", 410, 110),
    ]


def test_hotspot_top_actors_count_a_name_once_per_event(run):
    lines = [
        violence("a", 90, name1="X", name2="x"),
        violence("a", 20, name1="z", name2="y"),
    ]
    lines += [violence("a", 5, name1="w", name2="x"), violence("quiet", 50, name1="v")]
    assert run(jobs.hotspot_top_actors, *lines) == [
        (WEEK, "a", "x", 95, 2, 1),
        (WEEK, "a", "y", 20, 1, 2),
        (WEEK, "a", "z", 20, 1, 3),
    ]


def test_week_exactly_at_volume_threshold_breaks_streak(run):
    totals = {"20240110": 101, "20240111": 200, "20240118": 100, "20240125": 300}
    assert run(
        jobs.hotspot_streaks,
        *(violence("a", total, day) for day, total in totals.items()),
    ) == [
        ("a", WEEK, NEXT_WEEK, 2, 301),
        ("a", date(2024, 1, 25), date(2024, 1, 25), 1, 300),
    ]


def test_spike_requires_more_than_three_times_baseline(run):
    historical_lines = [
        violence("a", day="20231207"),
        violence("b", day="20231207"),
        violence("c", day="20231206"),
    ] * 8
    assert run(
        jobs.violence_spikes,
        *historical_lines,
        *map(violence, "a" * 6 + "b" * 7 + "c" * 5 + "d" * 4),
    ) == [
        (date(2023, 11, 30), "c", 8, 0.0),
        (date(2023, 12, 7), "a", 8, 0.0),
        (date(2023, 12, 7), "b", 8, 0.0),
        (WEEK, "b", 7, 2.0),
        (WEEK, "c", 5, 0.0),
    ]


def test_zones_cluster_sites_transitively_and_across_antimeridian(run):
    sites = [(0, 0), ("-0.0", "0.00"), (0, 0.899), (0, 1.798), (0, 2.698)]
    sites += [(10, 179.9), (10, -179.9), (91, 0), ("1e1", 0)]
    assert run(
        jobs.violence_zones,
        *(violence("", 2, latitude=lat, longitude=lon) for lat, lon in sites),
    ) == [
        (WEEK, 1, 0, 0, 3, 4, 8),
        (WEEK, 2, 10, -179.9, 2, 2, 4),
        (WEEK, 3, 0, 2.698, 1, 1, 2),
    ]


def test_protest_escalation_excludes_violence_on_same_day_or_eight_days_later(run):
    protests = [event_line(DAY, root="14", place=place) for place in "aab"]
    violent_events = [
        ("a", DAY),
        ("a", "20240112"),
        ("a", "20240116"),
        ("b", DAY),
        ("b", "20240117"),
    ]
    assert run(
        jobs.protest_escalation,
        *protests,
        *(violence(place, day=day) for place, day in violent_events),
    ) == [
        ("a", date(2024, 1, 9), 2, 2, 3),
        ("b", date(2024, 1, 9), 1, 0, None),
    ]


def test_class_transitions_require_consecutive_days(run):
    classes = {
        "20240101": ["14", "04"],
        "20240102": ["04"],
        "20240103": ["01", "19", "19"],
        "20240105": ["14"],
    }
    lines = [
        event_line(day, root=root, place="a")
        for day in classes
        for root in classes[day]
    ]
    assert run(jobs.event_class_transitions, *lines) == [
        ("04", "04", 1, 0.5),
        ("04", "19", 1, 0.5),
    ]


def test_news_file_validation(run):
    lines = [
        None,
        "x\t\t",
        event_line("20240230"),
        *[event_line(DAY, mentions=1)] * 3,
        f"1\t{DAY}",
    ]
    assert run(jobs.news_file_validation, *lines) == [
        ("a.tsv", 7, 2, 4, 1, 1, 1, 2, False)
    ]


def test_unlisted_codes_ignore_case_and_scheme_but_not_leading_zeros(run):
    lines = [event_line(DAY, code="42", country1="ZZ", country2="zz")]
    lines += [event_line("20240104", code="042", country1="zz")]
    lookup_tables = {
        "event_codes": [("042", "04", "Visit")],
        "country_codes": [("AAA", "actor", "Aland")],
    }
    assert run(
        jobs.news_unlisted_codes,
        *lines,
        event_line(DAY, country="aaa"),
        **lookup_tables,
    ) == [
        ("actor_country", "zz", 3, WEEK, date(2024, 1, 9)),
        ("event_code", "42", 1, date(2024, 1, 9), date(2024, 1, 9)),
    ]


def test_delivery_delay_profile(run):
    lines = map(event_line, ["20240112", DAY, DAY, "20231231"])
    assert run(jobs.delivery_delay_profile, *lines) == [
        (-2, 1, 0.25),
        (1, 2, 0.75),
        (10, 1, 1.0),
    ]


def test_rising_link_words_count_distinct_links(run):
    links = [
        (DAY, "x/old"),
        *(("20240111", link) for link in ("x/old-new", "x/old-new", "y/new--new?z/q")),
    ]
    assert run(
        jobs.rising_link_words, *(event_line(day, link=link) for day, link in links)
    ) == [
        (WEEK, "old", 1, 1, 1),
        (NEXT_WEEK, "new", 2, 2, 1),
    ]


def test_previous_rank_can_be_outside_top_five(run):
    lines = [event_line(DAY, name1=name) for name in "abcdef"] + [
        event_line("20240111", name1="f", name2="g")
    ]
    assert run(jobs.leader_rank_changes, *lines, watchlist=list(enumerate("abcdefgg")))[
        4:
    ] == [
        (WEEK, "e", 1, 5, 0, None),
        (NEXT_WEEK, "f", 1, 1, 1, 6),
        (NEXT_WEEK, "g", 1, 2, 0, None),
    ]


def test_whole_word_matches_count_once_per_event_and_require_share_above_five_percent(
    run,
):
    events = [
        ("Li Tan", "tan", 19),
        ("pakistan", "mayor", 500),
        ("may", "", 1),
        ("may", "", "n/a"),
    ]
    lines = [
        event_line(DAY, name1=actor1, name2=actor2, mentions=mentions)
        for actor1, actor2, mentions in events
    ]
    watchlist = list(enumerate(["tan", "may", "tan"]))
    assert run(jobs.trending_leaders_whole_word, *lines, watchlist=watchlist) == [
        (WEEK, "tan", 19, 1)
    ]


def test_watchlist_entry_audit(run):
    lines = [event_line(DAY, name1="Tan", name2="Stanford")] * 2 + [
        event_line(DAY, name1="pakistan")
    ]
    assert run(
        jobs.watchlist_entry_audit, *lines, watchlist=[(1, "tan"), (2, "t.n")]
    ) == [
        (1, "tan", 2, 5, 2, 3, "stanford"),
        (2, "t.n", 0, 0, 0, 0, None),
    ]


def test_actor_partner_pairs_are_undirected(run):
    lines = [
        event_line(DAY, name1=actor1, name2=actor2)
        for actor1, actor2 in ("ca", "ab", "aA")
    ]
    assert run(jobs.actor_top_partners, *lines, violence("", name1="a", name2="c")) == [
        ("a", "b", 1, 0, 2),
        ("a", "c", 2, 1, 1),
        ("b", "a", 1, 0, 1),
        ("c", "a", 2, 1, 1),
    ]


def test_conflict_pairs_are_directed(run):
    attacks = [
        ("b", "a", 5),
        ("a", "b", 4),
        ("a", "b", "n/a"),
        ("a", "a", 9),
        ("a", "", 9),
    ]
    lines = [
        violence("", mentions, country1=source, country2=target)
        for source, target, mentions in attacks
    ]
    assert run(jobs.weekly_conflict_pairs, *lines) == [
        (WEEK, "a", "b", 5, 2, 1),
        (WEEK, "b", "a", 5, 1, 2),
    ]


def test_actor_and_place_codes_resolve_to_same_country(run):
    codes = [("AAA", "actor", "Aland"), ("AA", "place", "Aland")]
    line = event_line(DAY, country1="AAA", country2="ZZZ", country="aa")
    assert run(jobs.weekly_countries_unified, line, country_codes=codes) == [
        (WEEK, "Aland", 2, 1),
        (WEEK, "zzz", 1, 2),
    ]


def test_rollup_distinguishes_empty_country_from_all_countries(run):
    lines = [
        violence("", country="AA", code1="GOV", code2="JUD"),
        event_line(DAY, root="14"),
    ]
    assert run(jobs.country_activity_rollup, *lines) == [
        (None, None, 2, 1, 1, 1, 0.5),
        (None, WEEK, 2, 1, 1, 1, 0.5),
        ("", None, 1, 0, 1, 0, 0.0),
        ("", WEEK, 1, 0, 1, 0, 0.0),
        ("aa", None, 1, 1, 0, 1, 1.0),
        ("aa", WEEK, 1, 1, 0, 1, 1.0),
    ]


def test_country_top_event_codes(run):
    lines = [
        event_line(DAY, country="AA", code=code) for code in ("042", "042", "42", "")
    ]
    assert run(
        jobs.country_top_event_codes,
        *lines,
        event_line(DAY),
        event_codes=[("042", "04", "Visit")],
    ) == [
        ("aa", "", None, 1, 0.25, 2),
        ("aa", "042", "Visit", 2, 0.5, 1),
        ("aa", "42", None, 1, 0.25, 3),
    ]
