"""End-to-end tests for the weekly reports. People, places and malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from lexitide import jobs
from lexitide.operators.trends import (
    HOTSPOT_RULE,
    TRENDING_RULE,
    RankingRule,
    apply_rule,
)
from tests.support import deliver, event_line, rows, write_tables

WATCHLIST = ["Varek", "varek", "lomi", "tesh", "dor", "ulma"]
FIRST = "2017_1_5/2017_1_12"
SECOND = "2017_1_12/2017_1_19"
COLUMNS = [
    "code1",
    "name1",
    "country1",
    "code2",
    "name2",
    "country2",
    "code",
    "root",
    "mentions",
    "place",
    "country",
]
EVENTS = [
    (
        "20170105",
        "AAAGOV",
        "ULMA",
        "AAA",
        "BBBGOV",
        "TESH",
        "BBB",
        "042",
        "04",
        10,
        "Port",
        "FF",
    ),
    (
        "20170106",
        "CCCGOV",
        "KING VAREK",
        "CCC",
        "AAAGOV",
        "ULMA",
        "AAA",
        "042",
        "04",
        30,
        "Dune",
        "CC",
    ),
    ("20170111", "REB", "REBEL", "", "", "", "", "190", "19", 150, "Ridge", "SS"),
    (
        "20170111",
        "SSSREB",
        "REBEL",
        "SSS",
        "JUD",
        "COURT",
        "",
        "190",
        "19",
        "x",
        "Ridge",
        "SS",
    ),
    (
        "20170111",
        "CVL",
        "DORFORD",
        "",
        "PPP",
        "AMBASSADOR",
        "PPP",
        "141",
        "14",
        4,
        "",
        "",
    ),
    (
        "20170112",
        "INS",
        "ARMY",
        "",
        "DDDGOV",
        "LOMI",
        "DDD",
        "180",
        "18",
        100,
        "Vale",
        "VV",
    ),
]
LINES = [event_line(day, **dict(zip(COLUMNS, fields))) for day, *fields in EVENTS]


@pytest.fixture
def exports(tmp_path):
    deliver(tmp_path / "exports", "a.tsv", LINES[:3])
    return deliver(tmp_path / "exports", "b.tsv", [*LINES[3:], ""])


def test_generates_all_nine_reports_from_small_archive(spark, exports, tmp_path):
    reports_df = jobs.weekly_reports_run(
        spark, exports, str(tmp_path / "out"), watchlist=WATCHLIST
    )
    expected = {
        "weekly_state_actors": ["(NO-STATE,5), (STATE,5)", "(NO-STATE,1), (STATE,1)"],
        "trending_leaders": ["(king varek,60), (tesh,10), (ulma,10)", "(lomi,100)"],
        "violence_hotspots": ["(ridge,151)"],
        "weekly_top_countries": [
            "(aaa,2), (ss,2), (bbb,1), (cc,1), (ccc,1)",
            "(ddd,1), (vv,1)",
        ],
        "weekly_top_event_codes": ["(042,2), (190,2), (141,1)", "(180,1)"],
        "weekly_top_leaders": ["(ulma,2), (tesh,1)", "(lomi,1)"],
        "weekly_violent_events": ["(VIOLENT,2)", "(VIOLENT,1)"],
        "weekly_protests": ["(PROTEST,1)"],
        "weekly_violent_actors": [
            "(NO-VIOLENT,9), (VIOLENT,1)",
            "(NO-VIOLENT,1), (VIOLENT,1)",
        ],
    }
    assert rows(reports_df) == sorted(
        (name, week, f"({week},[{items}])")
        for name in expected
        for week, items in zip((FIRST, SECOND), expected[name])
    )
    text = (tmp_path / "out" / "weekly_violent_events.txt").read_text()
    assert text == f"({FIRST},[(VIOLENT,2)])\n({SECOND},[(VIOLENT,1)])\n"


def test_rerun_overwrites_only_its_own_report(spark, exports, tmp_path):
    output = deliver(tmp_path / "out", "notes.txt", ["keep me"])
    jobs.weekly_protests(spark, exports, output)
    deliver(tmp_path / "exports", "c.tsv", [LINES[4]])
    jobs.weekly_protests(spark, exports, output)
    assert (
        tmp_path / "out" / "weekly_protests.txt"
    ).read_text() == f"({FIRST},[(PROTEST,2)])\n"
    assert {path.name for path in (tmp_path / "out").glob("[!.]*")} == {
        "notes.txt",
        "rejected",
        "weekly_protests.txt",
    }


def test_empty_source_produces_empty_reports(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        rows(
            jobs.weekly_reports_run(
                spark, str(tmp_path / "in"), str(tmp_path / "out"), ["weekly_protests"]
            )
        )
        == []
    )
    assert (tmp_path / "out" / "weekly_protests.txt").read_text() == ""


def test_unknown_report_raises_value_error(spark, exports):
    with pytest.raises(ValueError, match="choose reports"):
        jobs.weekly_reports_run(spark, exports, reports=["weekly_weather"])


def test_invalid_lines_are_quarantined_once_per_occurrence(spark, tmp_path):
    bad_date = event_line("20170132", name1="LOMI")
    bad_mentions = event_line("20170105", name1="VAREK", mentions="n/a")
    unlisted_actor = event_line("20170105", name1="POLICE", mentions="n/a")
    source = deliver(
        tmp_path / "in",
        "a.tsv",
        [bad_date, bad_date, bad_mentions, unlisted_actor, "", LINES[5]],
    )
    assert rows(
        jobs.trending_leaders(spark, source, str(tmp_path / "out"), WATCHLIST)
    ) == [(SECOND, "lomi", 100, 1)]
    assert rows(spark.read.parquet(str(tmp_path / "out" / "rejected")).drop("run")) == [
        ("a.tsv", bad_mentions, "bad_mentions"),
        ("a.tsv", bad_date, "bad_date"),
        ("a.tsv", bad_date, "bad_date"),
    ]


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        (event_line("DAY"), "bad_date"),
        (event_line("20170105", name2="TESH", mentions=" 5"), "bad_mentions"),
    ],
    ids=["date", "mentions"],
)
def test_strict_mode_fails_and_preserves_previous_report(
    spark, exports, tmp_path, line, reason
):
    jobs.trending_leaders(spark, exports, str(tmp_path / "out"), WATCHLIST, strict=True)
    previous_report = (tmp_path / "out" / "trending_leaders.txt").read_text()
    deliver(tmp_path / "exports", "c.tsv", [LINES[0], line])
    with pytest.raises(PySparkException, match=f"{reason} in c.tsv"):
        jobs.trending_leaders(
            spark, exports, str(tmp_path / "out"), WATCHLIST, strict=True
        )
    assert (tmp_path / "out" / "trending_leaders.txt").read_text() == previous_report


def test_hotspot_classes_and_thresholds_are_configurable(spark, exports):
    visits_df = jobs.violence_hotspots(
        spark, exports, classes=["04"], min_share=0.25, min_total=0, min_top_total=0
    )
    assert rows(visits_df) == [(FIRST, "dune", 30, 1)]


@pytest.mark.parametrize(
    ("rule", "totals", "n_events", "kept"),
    [
        pytest.param(
            RankingRule(min_mean=10 / 3), [10, 11], 3, [11], id="a mean at the limit"
        ),
        pytest.param(TRENDING_RULE, [95, 5], 1, [95], id="a share at the limit"),
        pytest.param(
            TRENDING_RULE,
            [50, 20, 14, 10, 6, 5, 5, 5, 5, 5],
            1,
            [50, 20, 14, 10, 6],
            id="shares of the top only",
        ),
        pytest.param(TRENDING_RULE, [5, -5], 1, [], id="a zero sum"),
        pytest.param(TRENDING_RULE, [1, -11], 1, [-11], id="a negative sum"),
        pytest.param(HOTSPOT_RULE, [1800, 200], 1, [1800], id="a tenth is not enough"),
        pytest.param(HOTSPOT_RULE, [101, 100], 1, [101], id="a volume at the limit"),
        pytest.param(
            HOTSPOT_RULE,
            [500] * 5 + [4] * 5 + [400],
            1,
            [500] * 5 + [400],
            id="an exact top ten",
        ),
    ],
)
def test_thresholds_are_exclusive(spark, rule, totals, n_events, kept):
    weekly_rows = [
        (date(2024, 1, 4), f"k{i}", total, n_events) for i, total in enumerate(totals)
    ]
    totals_df = spark.createDataFrame(
        weekly_rows, "week_start DATE, key STRING, total BIGINT, n_events BIGINT"
    )
    assert [
        total for _, total in rows(apply_rule(totals_df, rule).select("rank", "total"))
    ] == kept


def test_keyed_log_trends_supports_custom_weight_and_window(spark, tmp_path):
    hourly_timestamp_expr = (
        "timestamp'2024-01-01 23:30:00Z' + make_dt_interval(0, id) AS at"
    )
    log_df = spark.range(3).selectExpr(hourly_timestamp_expr, "'k' AS who", "2 AS w")
    source = write_tables(tmp_path)
    log_df.write.parquet(f"{source}/log.parquet")
    trends_df = jobs.keyed_log_trends(
        spark, source, table="log", time="at", key="who", weight="w", days=1
    )
    assert rows(trends_df) == [
        (date(2024, 1, 1), "k", 2, 1, 1.0),
        (date(2024, 1, 2), "k", 4, 1, 1.0),
    ]
