"""Tests for tables that are updated in place. Malformed lines and failures are simulated."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lexitide import jobs
from lexitide.plans.news.tables import merge_latest_events, merge_weekly_totals
from lexitide.plans.words.tables import merge_successor_counts, read_successor_counts
from lexitide.sources.books import read_book_lines
from lexitide.sources.event_table import read_event_table, read_quarantine
from lexitide.sources.files import Folder
from lexitide.sources.scratch import checkpoint_with_metrics, materialize, shared_folder
from lexitide.sources.store import TableStore
from lexitide.sources.tables import read_table
from tests.support import deliver, event_line, rows

TOTALS_SCHEMA = "week_start DATE, place STRING, total BIGINT, n_events BIGINT"


def load(spark, day_of_march, *lines):
    records = [
        (f"{day_of_march}.tsv", datetime(2024, 3, day_of_march), line) for line in lines
    ]
    return spark.createDataFrame(
        records, "file_name STRING, delivered_at TIMESTAMP_NTZ, line STRING"
    )


def interrupt_before_commit(spark, store_dir, merge_fn, lines_df):
    class FailingCommitStore(TableStore):
        def commit(self):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        merge_fn(FailingCommitStore(spark, str(store_dir)), lines_df)


def test_materialize_writes_to_configured_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_reliable_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(4), total=F.sum("id")
    )
    assert set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints
    assert (checkpointed_df.count(), metrics) == (4, {"total": 6})


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.stage("numbers", spark.range(1))
    second_writer.stage("numbers", spark.range(5))
    first_writer.commit()
    with pytest.raises(Py4JJavaError, match="already exists"):
        second_writer.commit()
    reopened_store = TableStore(spark, str(tmp_path))
    assert rows(reopened_store.read("numbers", "id BIGINT")) == [(0,)]
    assert spark.read.parquet(*reopened_store.obsolete_paths()).count() == 5


def test_ingestion_is_incremental_and_quarantines_lines_unchanged(spark, tmp_path):
    malformed_line = event_line("2024-01-09", name1="MiXed")
    initial_lines = [
        event_line("20240109", id=1),
        event_line("20240109", id=1),
        malformed_line,
        "",
        "\t\t",
    ]
    source = deliver(tmp_path / "in", "a.tsv", initial_lines)
    output = str(tmp_path / "out")
    for _ in range(2):
        assert jobs.news_event_ingest(spark, source, output).count() == 2
    line_without_link = event_line("20240112", id=2).removesuffix("\t")
    deliver(tmp_path / "in", "backfill.tsv", [line_without_link], at="2020-01-01")
    assert jobs.news_event_ingest(spark, source, output).count() == 3

    assert rows(read_quarantine(spark, output)) == [
        ("a.tsv", malformed_line, "bad_date")
    ]
    week_df = read_event_table(spark, output).filter("week_start = '2024-01-11'")
    ((file_name, path),) = rows(week_df.select("file_name", F.input_file_name()))
    assert file_name == "backfill.tsv" and "week_start=2024-01-11" in path


def test_ingestion_resumes_after_strict_mode_failure(spark, tmp_path):
    source = deliver(
        tmp_path / "in", "a.tsv", [event_line("20240109"), event_line("DAY")]
    )
    with pytest.raises(StreamingQueryException, match="bad_date in a.tsv"):
        jobs.news_event_ingest(spark, source, str(tmp_path / "out"), strict=True)
    assert jobs.news_event_ingest(spark, source, str(tmp_path / "out")).count() == 1


def test_jobs_return_same_rows_from_raw_and_ingested_sources(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    jobs.news_event_ingest(spark, source, str(tmp_path))
    for job in (
        jobs.weekly_top_countries,
        jobs.rising_link_words,
        jobs.delivery_delay_profile,
    ):
        assert rows(job(spark, str(tmp_path))) == rows(job(spark, source))


def test_upsert_keeps_latest_version_after_out_of_order_and_interrupted_loads(
    spark, tmp_path
):
    def read_latest_events():
        return rows(
            TableStore(spark, str(tmp_path)).read(
                "latest_events", "event_id STRING, event_date DATE, mentions INT"
            )
        )

    day = "20240109"
    older_df = load(
        spark,
        1,
        event_line(day, id=1, mentions=9),
        event_line(day, id="01"),
        event_line(day),
    )
    newer_df = load(
        spark,
        2,
        event_line("20230505", id=1, mentions=2),
        event_line("20230505", id=1, mentions=3),
    )
    merge_latest_events(TableStore(spark, str(tmp_path)), newer_df)
    interrupt_before_commit(spark, tmp_path, merge_latest_events, older_df)
    assert read_latest_events() == [("1", date(2023, 5, 5), 3)]
    for lines_df in (older_df, newer_df):
        merge_latest_events(TableStore(spark, str(tmp_path)), lines_df)
        assert read_latest_events() == [
            ("01", date(2024, 1, 9), None),
            ("1", date(2023, 5, 5), 3),
        ]


@pytest.mark.parametrize("order", [(1, 3, 2), (3, 1, 3)])
def test_upsert_breaks_delivery_time_ties_by_raw_line_across_loads(
    spark, tmp_path, order
):
    store = TableStore(spark, str(tmp_path))
    for mentions in order:
        merge_latest_events(
            store, load(spark, 1, event_line("20240109", id=7, mentions=mentions))
        )
    assert rows(store.read("latest_events", "event_id STRING, mentions INT")) == [
        ("7", 3)
    ]


def test_weekly_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    january, february = (
        event_line(day, root="19", place="A", mentions=5)
        for day in ("20240109", "20240209")
    )
    first_df = load(spark, 1, january, february)
    second_df = load(spark, 2, january, january)
    store = TableStore(spark, str(tmp_path))
    merge_weekly_totals(store, first_df)
    affected_path, unaffected_path = (
        store.paths("weekly_totals")[week] for week in ("2024-01-04", "2024-02-08")
    )

    interrupt_before_commit(spark, tmp_path, merge_weekly_totals, second_df)
    for lines_df in (second_df, first_df.union(second_df)):
        store = TableStore(spark, str(tmp_path))
        merge_weekly_totals(store, lines_df)
        totals = rows(store.read("weekly_totals", TOTALS_SCHEMA))
        assert totals == [(date(2024, 1, 4), "a", 15, 3), (date(2024, 2, 8), "a", 5, 1)]
    assert (
        store.paths("weekly_totals")["2024-02-08"] == unaffected_path
        and Path(unaffected_path).exists()
    )
    assert affected_path in store.obsolete_paths()
    assert not any(unaffected_path.startswith(path) for path in store.obsolete_paths())


def test_book_ingest_preserves_line_order(spark, tmp_path, configure, as_if_large):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines_by_file = {
        "z é+1.txt": [f"line {n % 50}" if n % 7 else "" for n in range(900)],
        "a.txt": ["same", "same"],
    }
    for day, (name, lines) in enumerate(lines_by_file.items(), 1):
        source = deliver(tmp_path / "in", name, lines, at=f"2024-01-0{day}")
    jobs.book_ingest(spark, source, str(tmp_path / "out"))
    books = rows(
        read_table(spark, str(tmp_path / "out"), "books").select(
            "book_id", "title", "added_at"
        )
    )
    assert books == [
        (1, "z é+1.txt", datetime(2024, 1, 1)),
        (2, "a.txt", datetime(2024, 1, 2)),
    ]
    assert rows(read_book_lines(spark, str(tmp_path / "out"))) == [
        (book_id, line_no, line)
        for book_id, name, _ in books
        for line_no, line in enumerate(lines_by_file[name], 1)
    ]


def test_successor_merge_skips_already_loaded_books(spark, tmp_path):
    book_lines_df = spark.createDataFrame(
        [(1, "a b a b"), (2, "a b c"), (3, None)], "book_id BIGINT, line STRING"
    )
    merge_successor_counts(
        TableStore(spark, str(tmp_path)), book_lines_df.filter("book_id = 1")
    )
    interrupt_before_commit(spark, tmp_path, merge_successor_counts, book_lines_df)
    for _ in range(2):
        store = TableStore(spark, str(tmp_path))
        merge_successor_counts(store, book_lines_df)
        assert rows(read_successor_counts(store)) == [
            ("a", "b", 3, 2),
            ("b", "a", 1, 1),
            ("b", "c", 1, 1),
        ]
        assert store.version == 2


def test_each_load_appends_one_partition_without_rewriting_others(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    merge_successor_counts(
        store, spark.range(20_000).selectExpr("0L AS book_id", "'a b w' || id AS line")
    )
    (initial_path,) = store.paths("successor_counts").values()
    for book_id in range(1, 5):
        merge_successor_counts(
            store,
            spark.range(book_id, book_id + 1).selectExpr(
                "id AS book_id", "'a b' AS line"
            ),
        )
    assert (
        initial_path in store.paths("successor_counts").values()
        and len(store.paths("successor_counts")) == 5
    )
    assert not store.obsolete_paths()
    assert rows(read_successor_counts(store).filter("word = 'a'")) == [
        ("a", "b", 20_004, 5)
    ]


def test_weekly_merge_deduplicates_touched_or_copied_files(spark, tmp_path):
    lines = [event_line("20240109", root="19", place="A", mentions=7)]
    output = str(tmp_path / "out")
    for input_dir, delivered_at in (
        ("in", "2024-01-10"),
        ("in", "2024-03-10"),
        ("copy", "2024-05-10"),
    ):
        totals_df = jobs.weekly_totals_merge(
            spark,
            deliver(tmp_path / input_dir, "a.tsv", lines, delivered_at),
            output,
            cutoffs=(),
        )
        assert rows(totals_df) == [(date(2024, 1, 4), "a", 7, 1)]
    totals_df = jobs.weekly_totals_merge(
        spark, deliver(tmp_path / "in", "a.tsv", lines * 2), output, cutoffs=()
    )
    assert rows(totals_df) == [(date(2024, 1, 4), "a", 21, 3)]


def test_upsert_is_idempotent(spark, tmp_path):
    source = deliver(
        tmp_path / "in",
        "a.tsv",
        [event_line("20240109", id=n % 2, mentions=n) for n in range(3)],
    )
    for _ in range(2):
        assert jobs.news_event_upsert(spark, source, str(tmp_path / "out")).count() == 2
        store = TableStore(spark, str(tmp_path / "out"))
        assert (store.version, store.read("winning_lines", "line STRING").count()) == (
            1,
            2,
        )


def test_recursive_book_ingest_preserves_ids_and_empty_files_after_interruption(
    spark, tmp_path, monkeypatch
):
    files = {
        "7.txt": "\ufeffa\r\n\ufeffb\rc\x0c \n\nd",
        "x +y/z/3.txt": "",
        "x +y/7.txt": "\n",
        "5.txt": "\ufeff",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())
    job_paths = (str(tmp_path / "in"), str(tmp_path / "out"))
    original_publish = Folder.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", publish_then_fail)
        jobs.book_ingest(spark, *job_paths)
    line_rows = [
        (7, "", 5, line_no, line)
        for line_no, line in enumerate(["a", "\ufeffb", "c\x0c ", "", "d"], 1)
    ]
    expected = [
        (3, "x +y/z", 0, 0, None),
        (5, "", 0, 0, None),
        *line_rows,
        (8, "x +y", 1, 1, ""),
    ]
    for _ in range(2):
        assert rows(jobs.book_ingest(spark, *job_paths)) == expected
