"""Tests for physical plan properties that cannot be verified from results alone."""

import pytest

from lexitide import jobs
from lexitide.operators.reports import (
    REPORT_NAMES,
    build_report_entries,
    build_standard_reports,
)
from lexitide.plans.news.inputs import load_watchlist, read_parsed_lines
from lexitide.sources import scratch
from tests.support import physical_plan


@pytest.fixture
def source(data_dir, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")
    return str(data_dir / "sf0.001")


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plans of intermediate results that a job materializes with metrics."""
    plans = []
    store_and_measure = scratch._store_and_measure

    def capture_plan(materialize_fn, df, aggregates):
        plans.append(physical_plan(df))
        return store_and_measure(materialize_fn, df, aggregates)

    monkeypatch.setattr(scratch, "_store_and_measure", capture_plan)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        jobs.weekly_leading_place,
        jobs.hotspot_revisions,
        jobs.protest_escalation,
        jobs.actor_top_partners,
        jobs.news_file_validation,
        jobs.country_activity_rollup,
        jobs.watchlist_hits,
        jobs.trending_leaders_whole_word,
    ],
)
def test_export_lines_are_scanned_and_split_once_in_jvm(spark, source, job):
    plan = physical_plan(job(spark, source))
    assert plan.count("FileScan") == plan.count("split(line") == 1
    assert plan.count("regexp_extract_all") <= 2
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_report_entries_use_single_scan_without_shuffle(spark, source):
    reports = build_standard_reports(
        REPORT_NAMES, lambda: load_watchlist(spark, source)
    )
    plan = physical_plan(
        build_report_entries(read_parsed_lines(spark, source), reports)
    )
    assert plan.count("FileScan") == plan.count("split(line") == 1
    assert plan.count("regexp_extract_all") == 2
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.top_phrase_successors,
        jobs.follower_counts_by_distance,
        jobs.top_cooccurring_letters_only,
    ],
)
def test_text_is_tokenized_once_with_column_pruning(spark, source, stored_plans, job):
    plan = physical_plan(job(spark, source)) + "".join(stored_plans)
    assert plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize(
    "job", [jobs.top_phrase_successors, jobs.actor_top_partners, jobs.hotspot_streaks]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, source, job):
    plan = physical_plan(job(spark, source))
    assert any(
        "WindowGroupLimit" in node and "Partial" in node for node in plan.splitlines()
    )
