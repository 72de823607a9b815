"""Tests for the intermediate data materialized by the word embeddings job."""

from lexitide.plans.words import models
from tests.support import rows, write_library


def test_word_pair_is_materialized_once_for_both_directions(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    original_materialize = models.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(models, "materialize", materialize_spy)
    embeddings_df = models.word_embeddings(
        spark, write_library(tmp_path, [["a b c", "a b"]]), dimensions=4
    )
    assert [word for word, _ in rows(embeddings_df)] == ["a", "b", "c"]
    assert [df.count() for df in materialized_dfs] == [3]
