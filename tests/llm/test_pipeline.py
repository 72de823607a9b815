"""Integration tests for the corpus pipeline. The email address is synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lexitide.llm.vocabularies import tokenizer_file
from tests.llm.support import generate_sentence, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    a, b, c, d, footer = (generate_sentence(rng, 40) for _ in range(5))
    rewrapped = "\n".join(" ".join(d.split()[start : start + 20]) for start in (0, 20))
    texts = [f"Home\n{a}\n{footer}", "too short", None, f"{b}\n{footer.upper()}"]
    texts += [f"{c} Ask me@mail.example.", d, rewrapped, a]
    docs_df = spark.createDataFrame(
        [(doc_id, text, None, "web", None) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    with_conflicting_columns(docs_df).write.parquet(str(tmp_path / "documents.parquet"))

    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == {0: f"{a}\n{footer}", 3: b, 4: f"{c} Ask [EMAIL].", 5: d}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_on_empty_input(spark, tmp_path, name, stage):
    docs_df = with_conflicting_columns(spark.createDataFrame([], DOCUMENTS_SCHEMA))
    result_df = stage(spark, docs_df, str(tmp_path))
    assert (result_df.dtypes, result_df.collect()) == (docs_df.dtypes, [])
