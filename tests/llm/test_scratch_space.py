"""Tests for cleanup of the scratch tables that corpus operators write to the shared directory."""

import random
from pathlib import Path

import pytest

from lexitide.llm.line_dedup import dedup_lines
from lexitide.sources import scratch
from lexitide.sources.scratch import materialize, materialize_result
from tests.llm.support import create_documents_df, generate_sentence
from tests.support import rows


@pytest.fixture(autouse=True)
def own_shared_folder(spark, tmp_path, monkeypatch):
    """Isolate scratch tables, since other applications may write to the configured directory.

    Checkpoints still use the configured directory.
    """
    scratch.checkpoint(spark.range(1))
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))


def list_scratch_tables(spark) -> set[Path]:
    return set(Path(scratch.shared_folder(spark)).glob("lexitide-*/*"))


def test_line_dedup_retains_only_duplicate_positions_table(spark):
    tables_before = list_scratch_tables(spark)
    line = generate_sentence(random.Random(0), 30)
    deduplicated_df = dedup_lines(create_documents_df(spark, [line, line.upper()]))
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert rows(deduplicated_df) == [(0, line, 1, 0), (1, "", 1, 1)]


def test_failed_step_cleans_up_only_its_own_tables(spark):
    input_df = materialize(spark.range(2))
    tables_before = list_scratch_tables(spark)

    def materialize_then_fail():
        materialize(input_df)
        raise KeyError

    with pytest.raises(KeyError):
        materialize_result(spark, materialize_then_fail)
    assert list_scratch_tables(spark) == tables_before
    assert rows(materialize(input_df)) == [(0,), (1,)]
