import pytest

from lexitide import cli, jobs
from tests.support import deliver, event_line, rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in ["--help", *jobs.__all__]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "usage: lexitide" in capsys.readouterr().out


def test_conf_option_requires_key_value_pairs():
    parser = cli.build_parser()
    assert parser.parse_args(["line_words", "in", "--conf", "a=b=c"]).conf == [
        ("a", "b=c")
    ]
    with pytest.raises(SystemExit, match="2"):
        parser.parse_args(["line_words", "in", "--conf", "a"])


def test_cli_runs_word_association_job(spark, tmp_path):
    source = deliver(tmp_path / "in", "book.txt", ["a b c d"])
    output_path = str(tmp_path / "out")
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "word_association_run",
            source,
            "--output",
            output_path,
            "--max-distance",
            "3",
            "--result",
            result_path,
        ]
    )
    assert ("top_followers", 3, 6, 6) in rows(spark.read.parquet(result_path))


def test_cli_runs_only_selected_reports(tmp_path, capsys):
    source = deliver(
        tmp_path / "in", "a.tsv", [event_line("20240109", name1="Ana Lomi", mentions=7)]
    )
    deliver(tmp_path, "names.txt", ["Lomi", ""])
    options = [
        "--reports",
        "trending_leaders",
        "--watchlist",
        str(tmp_path / "names.txt"),
        "--strict",
    ]
    cli.main(
        ["weekly_reports_run", source, "--output", str(tmp_path / "out"), *options]
    )
    assert [path.name for path in (tmp_path / "out").glob("*.txt")] == [
        "trending_leaders.txt"
    ]
    assert "(2024_1_4/2024_1_11,[(ana lomi,7)])" in capsys.readouterr().out
