import random
import re
from collections import Counter

from lexitide.llm.quality import assess_quality, filter_by_quality
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import rows


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "é ", "#| ", "\n", "\n", " \r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)),
    ]
    texts += [texts[-1], generate_sentence(rng, 200_000)]
    quality_df = assess_quality(create_documents_df(spark, texts))
    assert rows(quality_df.select(quality_df.columns[:7])) == [
        (n, *reference_quality_metrics(text or "")) for n, text in enumerate(texts)
    ]
    assert quality_df.filter("base_failed AND kept").count() == 0


def test_line_rules_remove_matching_lines_and_preserve_prose(spark):
    prose = generate_sentence(random.Random(2), 60)
    rejected_lines = {
        "BUY!!! NOW!!! $$$ ***.": (1, 0, 0),
        "Photo by somebody": (1, 0, 0),
        "News | Sport and games | Weather today.": (0, 1, 0),
        "Read more...": (0, 1, 0),
        "This site uses cookies.": (0, 0, 1),
        "cheap cheap cheap cheap cheap pills.": (0, 0, 1),
    }
    accepted_lines = [
        "Is it? Yes!",
        "He said: “Go.”",
        "これは文です。",
        "They listed three things:",
        "",
    ]
    quality_df = assess_quality(
        create_documents_df(
            spark, [f"{line}\n{prose}" for line in [*rejected_lines, *accepted_lines]]
        )
    )
    columns = [
        "doc_id",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "kept",
        "clean_text",
    ]
    expected = [(*counts, True, prose) for counts in rejected_lines.values()]
    expected += [(0, 0, 0, True, f"{line}\n{prose}") for line in accepted_lines]
    assert [row[1:] for row in rows(quality_df.select(columns))] == expected


def test_thresholds_are_inclusive(spark):
    words = [f"w{n:02d}." for n in range(60)]
    min_length_text = " ".join(words[:20])
    expected_by_text = {
        min_length_text: True,
        " ".join(words[:19]): False,
        f"{min_length_text}\n{'#' * 80}": True,
        f"{min_length_text}\n{'#' * 81}": False,
        " ".join(words[:51] + words[:9]): True,
        " ".join(words[:50] + words[:9]): False,
    }
    assert rows(
        assess_quality(create_documents_df(spark, expected_by_text)).select(
            "doc_id", "kept"
        )
    ) == list(enumerate(expected_by_text.values()))


def test_filter_cleans_text_and_preserves_schema(spark):
    prose = generate_sentence(random.Random(3), 40)
    docs_df = create_documents_df(
        spark, [f"Home\n{prose}", prose, prose, None, "short"], [None, 1, 1, 2, 3]
    )
    docs_df = with_conflicting_columns(docs_df.selectExpr("*", "0L AS n_chars"))
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df) == [
        (doc_id, prose, len(prose), *CONFLICTING_COLUMN_NAMES)
        for doc_id in (None, 1, 1)
    ]
