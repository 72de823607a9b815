"""Tests for parsing export lines. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException

from lexitide.functions.dates import week_label
from lexitide.operators.events import parse_lines, to_events
from lexitide.sources.exports import read_export_lines, union_exports
from tests.support import deliver, event_line, rows


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [("a.tsv", line) for line in lines], "file_name STRING, line STRING"
    )


def test_classifies_lines_as_valid_blank_or_bad_date(spark):
    blank_lines = [None, "", "20240109", "\t\t\t", "one\t\t"]
    bad_date_lines = [
        event_line(day, root="14")
        for day in ("DAY", "20170132", "20230229", "2024019", " 20240109", "")
    ]
    valid_lines = [event_line("20240229"), "\t19691231"]
    problems = [
        row.problem
        for row in parse_lines(
            create_lines_df(spark, blank_lines + bad_date_lines + valid_lines)
        ).collect()
    ]
    assert problems == ["blank"] * 5 + ["bad_date"] * 6 + [None] * 2


def test_fields_are_lowercased_untrimmed_and_empty_when_missing(spark):
    truncated_line = "\t".join(
        event_line("20240109", name1=' "Ö" ', place="Lost").split("\t")[:20]
    )
    event = to_events(create_lines_df(spark, [truncated_line])).first()
    assert (event.event_date, event.actor1_name) == (date(2024, 1, 9), ' "ö" ')
    assert (event.location, event.mentions) == ("", None)


def test_mentions_parse_strictly_as_int32_or_null(spark):
    valid_cases = {
        "+5": 5,
        "005": 5,
        "-2": -2,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    expected_by_text = valid_cases | dict.fromkeys(
        ["x", "5.0", "1e2", " 5", "5 ", "", "+", "2147483648"]
    )
    events_df = to_events(
        create_lines_df(
            spark, [event_line("20240109", mentions=text) for text in expected_by_text]
        )
    )
    assert [row.mentions for row in events_df.collect()] == list(
        expected_by_text.values()
    )


def test_weeks_start_on_thursday(spark):
    expected_labels = {
        "20170104": "2016_12_29/2017_1_5",
        "20170105": "2017_1_5/2017_1_12",
        "20170111": "2017_1_5/2017_1_12",
        "20170112": "2017_1_12/2017_1_19",
        "19691231": "1969_12_25/1970_1_1",
    }
    events_df = to_events(
        create_lines_df(spark, [event_line(day) for day in expected_labels])
    )
    assert [
        row[0] for row in events_df.select(week_label("week_start")).collect()
    ] == list(expected_labels.values())


def test_strict_parsing_raises_on_bad_date_even_if_row_is_filtered_out(spark):
    assert (
        to_events(
            create_lines_df(spark, [None, "", "x\t\t", event_line("20240109")]),
            strict=True,
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="bad_date in a.tsv"):
        to_events(create_lines_df(spark, [event_line("20170132")]), strict=True).filter(
            "root_code = '14'"
        ).collect()


def test_export_lines_include_file_name_and_delivery_time(spark, tmp_path):
    source = deliver(tmp_path, "a b+c%.tsv", ["x", "x"], at="2024-03-10T02:30:00")
    lines_df = read_export_lines(spark, source)
    assert (
        rows(union_exports(lines_df, lines_df))
        == [("a b+c%.tsv", datetime(2024, 3, 10, 2, 30), "x")] * 4
    )


def test_reads_export_split_into_part_files(spark, tmp_path):
    deliver(tmp_path / "file_name=007", "part-0", ["x"])
    deliver(tmp_path / "file_name=007", "part-1", ["y"])
    assert rows(read_export_lines(spark, str(tmp_path)).drop("delivered_at")) == [
        ("007", "x"),
        ("007", "y"),
    ]


def test_missing_directory_raises_and_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_export_lines(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_export_lines(spark, str(tmp_path / "missing"))
