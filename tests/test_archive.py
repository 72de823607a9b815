"""Tests for reading and archiving nested export files. The malformed lines and the failure are simulated."""

import pytest

from lexitide import jobs
from lexitide.sources.exports import read_export_lines
from lexitide.sources.files import Folder
from tests.support import deliver, event_line, rows

JANUARY = event_line("20240109", root="19", name1="É")
MARCH = event_line("20240301")
BROKEN = event_line("DAY")


@pytest.fixture
def nested(tmp_path):
    deliver(tmp_path / "in" / "a b" / "deep", "same.tsv", [JANUARY, BROKEN, ""])
    deliver(tmp_path / "in" / "year=2024", "same.tsv", [JANUARY, MARCH])
    return deliver(tmp_path / "in", "same.tsv", [JANUARY])


def test_file_name_is_relative_path_at_any_depth(spark, nested):
    line_counts_df = read_export_lines(spark, nested).groupBy("file_name").count()
    assert rows(line_counts_df) == [
        ("a b/deep/same.tsv", 3),
        ("same.tsv", 1),
        ("year=2024/same.tsv", 2),
    ]
    assert rows(read_export_lines(spark, f"{nested}/same.tsv").select("file_name")) == [
        ("same.tsv",)
    ]


@pytest.mark.parametrize("job", [jobs.weekly_state_actors, jobs.stream_state_actors])
def test_reports_match_for_nested_exports_and_archive(spark, nested, tmp_path, job):
    jobs.news_archive_compaction(spark, nested, str(tmp_path / "archive"))
    expected = [
        ("2024_1_4/2024_1_11", "NO-STATE", 6, 1),
        ("2024_2_29/2024_3_7", "NO-STATE", 2, 1),
    ]
    assert (
        rows(job(spark, nested))
        == rows(job(spark, str(tmp_path / "archive")))
        == expected
    )


def test_compaction_archives_lines_exactly_once_after_interruption_and_reruns(
    spark, nested, tmp_path, monkeypatch
):
    archive_dir = tmp_path / "archive"
    extra_sources = [deliver(tmp_path / "more", "same.tsv", [MARCH])]
    original_publish = Folder.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", publish_then_fail)
        jobs.news_archive_compaction(spark, nested, str(archive_dir), extra_sources)
    expected = [
        ("2024/01", 3, 1, 3 * 69, 3),
        ("2024/03", 2, 1, 2 * 65, 0),
        ("undated", 2, 2, 60, 0),
    ]
    for _ in range(2):
        assert (
            rows(
                jobs.news_archive_compaction(
                    spark, nested, str(archive_dir), extra_sources
                )
            )
            == expected
        )
    assert [
        path.read_text(encoding="utf-8") for path in archive_dir.glob("2024/01/part-*")
    ] == [f"{JANUARY}\n" * 3]
