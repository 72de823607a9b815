import pytest
from pyspark.sql import functions as F

from lexitide.operators.watchlist import Watchlist
from tests.support import rows

ENTRIES = [
    "varek",
    "varek",
    "lomi",
    "tesh",
    "dor",
    "ulma",
    "q. r",
    "ul",
    "a\\e(b",
    "o'é",
]


@pytest.fixture(params=[100, -1], ids=["inline", "joined"])
def watchlist_of(spark, request):
    def make_watchlist(entries):
        entries_df = spark.createDataFrame(
            list(enumerate(entries, 1))[::-1], "entry_no BIGINT, entry STRING"
        )
        return Watchlist(entries_df, max_inline=request.param)

    return make_watchlist


def names(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "name STRING")


def test_keeps_first_two_hits_per_event_in_watchlist_order(spark, watchlist_of):
    expected = {
        ("dor", "tesh"): [(4, 2, "tesh"), (5, 1, "dor")],
        ("lomi", "ana lomi"): [(3, 1, "lomi")],
        ("king varek", "lomi"): [(1, 1, "king varek"), (2, 1, "king varek")],
        ("dorford", "ambassador"): [(5, 2, "ambassador")],
        ("ulma", ""): [(6, 1, "ulma"), (8, 1, "ulma")],
        ("police", ""): [],
    }
    events_df = spark.createDataFrame(
        list(expected), "actor1_name STRING, actor2_name STRING"
    )
    actual = {
        row[:2]: [tuple(hit) for hit in row.hits]
        for row in watchlist_of(ENTRIES).with_hits(events_df).collect()
    }
    assert actual == expected


@pytest.mark.parametrize("whole_word", [False, True])
def test_entries_match_as_literal_text(spark, watchlist_of, whole_word):
    texts = [
        "q. r",
        "qx r",
        "xa\\e(b",
        "o'é dor",
        "dor dor",
        "ul ulma",
        "dor-tesh",
        "",
        "d",
    ]
    padding = " " if whole_word else ""
    matched_df = watchlist_of(ENTRIES).with_entries(
        names(spark, *texts), F.col("name"), "found", whole_word
    )
    assert {
        row.name: [item.entry for item in row.found] for row in matched_df.collect()
    } == {
        text: [
            entry
            for entry in ENTRIES
            if padding + entry + padding in padding + text + padding
        ]
        for text in texts
    }


def test_duplicate_entries_do_not_duplicate_listed_rows(spark, watchlist_of):
    flagged_df = watchlist_of(ENTRIES).with_listed(
        names(spark, "varek", "king varek", "o'é", ""), "name", "listed"
    )
    assert rows(flagged_df) == [
        ("", False),
        ("king varek", False),
        ("o'é", True),
        ("varek", True),
    ]


@pytest.mark.parametrize(
    ("entries", "n_found"),
    [([], 0), (["", "x"], 1)],
    ids=["no entries", "an empty entry"],
)
def test_handles_empty_watchlist_and_empty_entry(spark, watchlist_of, entries, n_found):
    matched_df = watchlist_of(entries).with_entries(
        names(spark, "", "ab"), F.col("name"), "found"
    )
    assert [len(row.found) for row in matched_df.collect()] == [n_found] * 2
