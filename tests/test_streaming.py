"""Tests for streaming jobs across micro-batches, restarts and failures. Malformed lines and failures are synthetic."""

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from lexitide import jobs
from lexitide.operators.watchlist import MAX_INLINE_ENTRIES, Watchlist
from lexitide.sources.store import TableStore
from tests.support import deliver, event_line, rows

WEEK = date(2024, 1, 4)
LABEL = "2024_1_4/2024_1_11"


class StreamHarness:
    """Manage the source and output directories of a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = folder / "in"
        self.output = folder / "out"
        self.source.mkdir()

    def deliver(self, at, *lines):
        deliver(self.source, f"{len(list(self.source.iterdir()))}.tsv", lines, at)

    def run(self, job, **options):
        return rows(
            job(
                self.spark,
                str(self.source),
                str(self.output),
                **{"files_per_batch": 1, **options},
            )
        )

    def rejected(self):
        return rows(
            self.spark.read.parquet(str(self.output / "rejected")).select(
                "file_name", "reason"
            )
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@contextmanager
def failing_after_commit():
    """Inject and expect a failure after a batch is committed to the sink but before it is checkpointed."""
    original_commit = TableStore.commit

    def commit_and_fail(store, **metadata):
        original_commit(store, **metadata)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(TableStore, "commit", commit_and_fail)
        yield


def make_violent_event_line(day, mentions, place="A"):
    return event_line(day, root="19", place=place, mentions=mentions)


def test_report_includes_late_events_and_counts_replayed_batch_once(feed):
    feed.deliver(
        "2024-01-10", make_violent_event_line("20240109", 60), event_line("DAY")
    )
    feed.deliver("2024-06-01", make_violent_event_line("20240531", 5))
    assert feed.run(jobs.stream_violence_hotspots) == []
    feed.deliver("2024-06-02", make_violent_event_line("20240104", 60))
    with failing_after_commit():
        feed.run(jobs.stream_violence_hotspots)
    for _ in range(2):
        assert feed.run(jobs.stream_violence_hotspots) == [(LABEL, "a", 120, 1)]
    assert (
        feed.output / "violence_hotspots.txt"
    ).read_text() == f"({LABEL},[(a,120)])\n"
    assert feed.rejected() == [("0.tsv", "bad_date")]


@pytest.mark.parametrize(
    "max_inline", [10, 1], ids=["short watchlist", "long watchlist"]
)
def test_invalid_leader_mentions_are_quarantined_or_fail_in_strict_mode(
    spark, feed, max_inline
):
    watchlist = Watchlist(
        Watchlist.of_names(spark, ["lomi", "tesh"]).entries, max_inline
    )
    feed.deliver(
        "2024-01-10", event_line("20240109", name1="Ana Lomi", name2="Tesh", mentions=4)
    )
    feed.deliver(
        "2024-01-11",
        event_line("20240110", name2="Tesh", mentions=3),
        event_line("20240110", name1="Tesh"),
    )
    with pytest.raises(StreamingQueryException, match="bad_mentions in 1.tsv"):
        feed.run(jobs.stream_trending_leaders, watchlist=watchlist, strict=True)
    leaders = feed.run(jobs.stream_trending_leaders, watchlist=watchlist)
    assert leaders == [(LABEL, "ana lomi", 4, 2), (LABEL, "tesh", 7, 1)]
    assert feed.rejected() == [("1.tsv", "bad_mentions")]


def test_empty_source_produces_empty_report(feed):
    assert feed.run(jobs.stream_state_actors) == []
    assert (feed.output / "weekly_state_actors.txt").read_text() == ""


def test_watchlist_can_grow_past_inline_limit_between_runs(spark, feed):
    names = ["lomi", *(f"nobody{i}" for i in range(MAX_INLINE_ENTRIES))]
    options = {"reports": ["trending_leaders"], "lateness": "2 days"}
    feed.deliver(
        "2024-01-10",
        event_line("20240109", name1="Lomi", mentions=4),
        event_line("DAY"),
    )
    assert feed.run(jobs.stream_weekly_reports, watchlist=names[:-1], **options) == []
    feed.deliver(
        "2024-01-11",
        event_line("20240109", name1="Lomi", mentions=3),
        event_line("DAY"),
    )
    feed.deliver("2024-01-13", "")
    with failing_after_commit():
        feed.run(jobs.stream_weekly_reports, watchlist=names, **options)
    report_rows = feed.run(jobs.stream_weekly_reports, watchlist=names, **options)
    assert report_rows == [("trending_leaders", LABEL, "lomi", 7, 1)]
    assert feed.rejected() == [("0.tsv", "bad_date"), ("1.tsv", "bad_date")]
    assert [path.name for path in (feed.output / "checkpoints").iterdir()] == ["totals"]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_week_closes_after_allowed_lateness_and_late_events_are_quarantined(
    feed, files_per_batch
):
    options = {
        "reports": ["weekly_violent_events"],
        "lateness": "2 days",
        "files_per_batch": files_per_batch,
    }
    feed.deliver(
        "2024-01-10",
        make_violent_event_line("20240109", 1),
        make_violent_event_line("20420117", 1),
    )
    feed.deliver(
        "2024-01-12T23:59:59",
        make_violent_event_line("20240110", 1),
        make_violent_event_line("20240112", 1),
    )
    assert feed.run(jobs.stream_weekly_reports, **options) == []
    feed.deliver(
        "2024-01-13",
        make_violent_event_line("20240110", 1),
        make_violent_event_line("20240113", 1),
    )
    first_week = ("weekly_violent_events", LABEL, "VIOLENT", 2, 1)
    assert feed.run(jobs.stream_weekly_reports, **options) == [first_week]
    feed.deliver("2024-01-11", make_violent_event_line("20240110", 1))
    feed.deliver("2024-01-25", make_violent_event_line("20240124", 1))
    second_week = ("weekly_violent_events", "2024_1_11/2024_1_18", "VIOLENT", 2, 1)
    assert feed.run(jobs.stream_weekly_reports, **options) == [second_week, first_week]
    assert feed.rejected() == [("2.tsv", "late"), ("3.tsv", "late")]


def test_weeks_close_by_delivery_time_and_are_evicted_from_state(spark, feed):
    feed.deliver(
        "2024-01-10",
        event_line("20240109", code="190"),
        event_line("20420117", code="042"),
    )
    feed.deliver(
        "2024-01-17T23:59:59",
        event_line("20240104", code="190"),
        event_line("20240104"),
    )
    assert feed.run(jobs.stream_closed_weeks) == []

    feed.deliver("2024-01-18", "")
    expected = [(WEEK, "", 1, 2), (WEEK, "190", 2, 1)]
    assert feed.run(jobs.stream_closed_weeks) == expected

    feed.deliver("2024-01-18", event_line("20240109", code="190"), event_line("DAY"))
    with failing_after_commit():
        feed.run(jobs.stream_closed_weeks)
    assert feed.run(jobs.stream_closed_weeks) == expected
    assert feed.rejected() == [("3.tsv", "bad_date"), ("3.tsv", "late")]
    state_df = spark.read.format("statestore").load(
        str(feed.output / "checkpoints" / "closed_weeks")
    )
    assert rows(state_df.select("key.event_code")) == [("042",)]


def test_line_redelivered_years_later_is_deduplicated(feed):
    line, correction = (
        event_line("20240109", id=1, place=place) for place in ("Vale", "VALE")
    )
    feed.deliver("2024-01-10", line, line, event_line("DAY"))
    assert feed.run(jobs.stream_distinct_events) == [
        ("1", date(2024, 1, 9), "", "vale")
    ]
    feed.deliver("2026-01-10", line, correction)
    assert (
        feed.run(jobs.stream_distinct_events)
        == [("1", date(2024, 1, 9), "", "vale")] * 2
    )
    assert feed.rejected() == [("0.tsv", "bad_date")]


def test_uses_rocksdb_state_store_and_preserves_session_config(spark, feed):
    feed.deliver("2024-01-10", event_line("20240109", id=1))
    original_conf = spark.conf.getAll
    feed.run(jobs.stream_distinct_events)
    assert (
        "RocksDBStateStoreProvider"
        in (feed.output / "checkpoints" / "events" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_protests_are_counted_in_seven_day_sliding_windows(feed):
    feed.deliver(
        "2024-01-10", event_line("20240109", root="14", country="AA", mentions=5)
    )
    feed.run(jobs.stream_rolling_protests)
    feed.deliver(
        "2024-03-01", event_line("20240103", root="14", country="AA", mentions="n/a")
    )
    actual = {
        last_day.day: (n, total)
        for _, last_day, n, total in feed.run(jobs.stream_rolling_protests)
    }
    assert actual == dict.fromkeys(range(3, 9), (1, 1)) | {9: (2, 6)} | dict.fromkeys(
        range(10, 16), (1, 5)
    )


def test_late_event_merges_two_episodes(feed):
    feed.deliver(
        "2024-01-12",
        make_violent_event_line("20240101", 1),
        make_violent_event_line("20240107", 2),
        make_violent_event_line("20240111", 4),
    )
    assert len(feed.run(jobs.stream_violence_episodes)) == 3
    feed.deliver("2024-05-01", make_violent_event_line("20240104", 8))
    assert feed.run(jobs.stream_violence_episodes) == [
        ("a", date(2024, 1, 1), date(2024, 1, 7), 3, 11),
        ("a", date(2024, 1, 11), date(2024, 1, 11), 1, 4),
    ]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_alert_fires_once_on_delivery_that_crosses_volume_threshold(
    feed, files_per_batch
):
    offsetting_lines = [
        make_violent_event_line("20240104", mentions, "B") for mentions in (200, -150)
    ]
    feed.deliver(
        "2024-01-05", make_violent_event_line("20240104", 100), *offsetting_lines
    )
    assert feed.run(jobs.stream_hotspot_alerts, files_per_batch=files_per_batch) == []
    feed.deliver("2024-01-06", make_violent_event_line("20240105", "n/a"))
    feed.deliver("2024-01-07", make_violent_event_line("20240106", -50))
    with failing_after_commit():
        feed.run(jobs.stream_hotspot_alerts, files_per_batch=files_per_batch)
    alerts = [(WEEK, "a", date(2024, 1, 6), 101)]
    assert (
        feed.run(jobs.stream_hotspot_alerts, files_per_batch=files_per_batch) == alerts
    )
    feed.deliver("2024-01-08", make_violent_event_line("20240107", 500))
    assert (
        feed.run(jobs.stream_hotspot_alerts, files_per_batch=files_per_batch) == alerts
    )


@pytest.mark.parametrize(
    ("files_per_batch", "fails"), [(None, False), (1, False), (1, True)]
)
def test_alerts_wait_for_all_files_of_a_delivery(feed, files_per_batch, fails):
    for x, y, z in ((120, 150, -100), (130, -100, 150)):
        feed.deliver(
            "2024-01-05",
            *(
                make_violent_event_line("20240104", *pair)
                for pair in zip((x, y, z), "xyz")
            ),
        )
    feed.deliver("2024-01-05", make_violent_event_line("20240104", 101, "w"))
    if fails:
        with failing_after_commit():
            feed.run(jobs.stream_hotspot_alerts, files_per_batch=files_per_batch)
    alerts = [(WEEK, "w", date(2024, 1, 5), 101), (WEEK, "x", date(2024, 1, 5), 250)]
    assert (
        feed.run(jobs.stream_hotspot_alerts, files_per_batch=files_per_batch) == alerts
    )


def test_successor_counts_outside_top_k_persist_across_batches(feed):
    assert feed.run(jobs.stream_top_successors, k=1) == []
    feed.deliver("2024-01-01", "a b", "a b", "a b", "a c", "a c", "x y")
    assert feed.run(jobs.stream_top_successors, k=1) == [
        ("a", "b", 3, 1),
        ("x", "y", 1, 1),
    ]
    feed.deliver("2024-01-02", "A, c!", "a c", "")
    with failing_after_commit():
        feed.run(jobs.stream_top_successors, k=1)
    assert feed.run(jobs.stream_top_successors, k=1) == [
        ("a", "c", 4, 1),
        ("x", "y", 1, 1),
    ]
