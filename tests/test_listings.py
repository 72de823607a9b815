import pytest

from lexitide import jobs
from lexitide.sources import listings
from tests.support import count_cooccurrence, deliver, rank_pairs, rows, write_tables


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


@pytest.fixture
def books(tmp_path):
    deliver(tmp_path / "books", "one.txt", ["a b a c", "B, a!\r", ""])
    return deliver(tmp_path / "books", "two.txt", ["solo", "...", "c c"])


def test_listing_has_one_line_per_word(spark, books, tmp_path):
    jobs.word_cooccurrence(spark, books, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        "(a,[(b,2), (a,1), (c,1)])",
        "(b,[(a,3), (c,1)])",
        "(c,[(a,2), (b,1), (c,1)])",
    ]


def test_listing_is_globally_sorted_and_round_trips(spark, tmp_path, as_if_large):
    lines = [f"w{n} “é{n % 5}” ﻿x \U0001f65a �" for n in range(200)]
    result_df = jobs.top_cooccurring_words(
        spark, deliver(tmp_path / "in", "a.txt", lines), str(tmp_path / "out"), k=10
    )
    output_words = [
        line[1:].split(",")[0] for line in read_output_lines(tmp_path / "out")
    ]
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert output_words == sorted(set(output_words))
    assert rows(result_df) == rank_pairs(count_cooccurrence(lines), 10)


def test_list_exceeding_row_limit_is_written_as_one_line(
    spark, tmp_path, monkeypatch, configure, as_if_large
):
    lines = [f"hub w{n}" for n in range(25_000)]
    source = deliver(tmp_path / "in", "a.txt", lines)
    jobs.word_cooccurrence(spark, source, str(tmp_path / "whole"))
    monkeypatch.setattr(listings, "MAX_ITEMS_PER_ROW", 20_000)
    monkeypatch.setattr(listings, "MAX_BYTES_PER_ROW", 1000)
    configure("spark.sql.files.maxPartitionBytes", "70000")
    jobs.word_cooccurrence(spark, source, str(tmp_path / "out"))
    assert [
        line.count("(w")
        for line in read_output_lines(tmp_path / "out")
        if line.startswith("(hub,")
    ] == [25_000]
    assert read_output_lines(tmp_path / "out") == read_output_lines(tmp_path / "whole")
    assert rows(listings.read_listing(spark, str(tmp_path / "out"))) == rank_pairs(
        count_cooccurrence(lines)
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.word_cooccurrence,
        jobs.top_cooccurring_words,
        jobs.top_successors,
        jobs.top_followers,
    ],
)
def test_raises_if_output_path_exists(spark, books, tmp_path, job):
    with pytest.raises(FileExistsError):
        job(spark, books, str(tmp_path))


def test_association_run_summarizes_written_listings(spark, books, tmp_path):
    assert rows(
        jobs.word_association_run(spark, books, str(tmp_path / "out"), cooccurring_k=2)
    ) == [
        ("top_cooccurring_words", 3, 6, 10),
        ("top_followers", 3, 6, 7),
        ("top_successors", 3, 4, 5),
        ("word_cooccurrence", 3, 8, 12),
    ]
    assert read_output_lines(tmp_path / "out" / "top_successors") == [
        "(a,[(b,1), (c,1)])",
        "(b,[(a,2)])",
        "(c,[(c,1)])",
    ]


def test_association_run_writes_nothing_if_any_listing_exists(spark, books, tmp_path):
    (tmp_path / "out" / "top_followers").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        jobs.word_association_run(spark, books, str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["top_followers"]


def test_summary_counts_are_zero_without_word_pairs(spark, tmp_path):
    summary = rows(
        jobs.word_association_run(
            spark, deliver(tmp_path / "in", "a.txt", ["alone", ""])
        )
    )
    assert [row[1:] for row in summary] == [(0, 0, 0)] * 4


@pytest.mark.parametrize("items_per_row", [0, 100], ids=["in pieces", "whole"])
def test_output_is_partitioned_by_language(spark, tmp_path, monkeypatch, items_per_row):
    monkeypatch.setattr(listings, "MAX_ITEMS_PER_ROW", items_per_row)
    source = write_tables(
        tmp_path / "in", book_lines=[(1, 1, "b a b"), (2, 1, "x y")], books=[(1, "qaa")]
    )
    jobs.language_top_successors(spark, source, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out" / "lang=qaa") == [
        "(a,[(b,1)])",
        "(b,[(a,1)])",
    ]
    assert read_output_lines(tmp_path / "out" / "lang=unknown") == ["(x,[(y,1)])"]
