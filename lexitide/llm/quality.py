"""Heuristic quality filtering: line-level cleaning followed by document-level checks.

Low-quality lines are removed first so that a menu or cookie notice doesn't disqualify a good article.
A document is rejected if too much of it is removed, or if it is too short or repetitive.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.llm.arrays import (
    Words,
    to_list_array,
    list_offsets,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    run_start_mask,
    segment_sums,
    window_hashes,
)
from lexitide.llm.documents import (
    map_texts,
    restore_columns_with_text,
    alias_passthrough_columns,
)

# SYMBOLS are rare in prose; _DECORATIONS adds characters used for decoration and emphasis.
SYMBOLS = b"#*$%&|<>"
_DECORATIONS = SYMBOLS + b"!?=~^_{}\\"
_WHITE_SPACE = b" \t\n\v\f\r"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？؟।]|[:;]\s*$"""
_MENU_SEPARATOR = r"\||\s[>»›→•·/]\s"
# Link and button labels; a line containing only one of these counts as navigation.
_MENU_LABELS = (
    "home|menu|search|log ?in|log ?out|sign in|sign up|next( page)?|previous( page)?|back to top|read more"
    r"|skip to (main )?content|contact us|about us|share( this)?|page \d+ of \d+"
)
# Boilerplate phrases from legal, consent and placeholder notices.
_NOTICES = (
    r"all rights reserved|copyright (©|\(c\)|\d{4})|© ?\d{4}|licensed under|spdx-license-identifier"
    "|terms of (use|service)|privacy policy|cookie policy|(uses?|use of|accept( all)?) cookies"
    "|enable javascript|javascript is (disabled|required)|subscribe to our newsletter|click here|lorem ipsum"
)
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost_chars long, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Line- and document-level thresholds. Character counts exclude ASCII whitespace."""

    max_decoration_share: float = 0.2
    """Lines with a higher fraction of symbols, exclamation and question marks fail the punctuation rule."""
    max_fragment_chars: int = 60
    """Lines up to this length fail the punctuation rule if they have no sentence-ending punctuation."""
    max_menu_item_chars: int = 25
    """A line is navigation if separators split it into three or more items of at most this mean length."""
    max_notice_chars: int = 200
    """Lines up to this length are boilerplate if they contain a known notice phrase."""
    max_stutter_share: float = 0.5
    """A line is boilerplate (keyword stuffing) if a higher fraction of its words repeat the previous word."""
    max_lost_percent: int = 50
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics, cleaned text and a keep flag for every row, in one pass without a shuffle.

    The output has ``doc_id`` followed by these columns, computed from the original text:

    * ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total code points;
    * ``n_symbols``: characters in :data:`SYMBOLS`;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by any repeated n-gram of ``repeat_window`` words;
    * ``base_failed``: the text has too few words, or too many repeated ones;
    * ``kept``: not ``base_failed``, and the failed lines hold at most ``max_lost_percent`` of ``word_chars``;
    * the number of lines that fail each rule, their ``lost_chars``, and ``clean_text`` with them removed.

    A null text is treated as empty, and an empty text is rejected. Blank lines never fail. Rows are
    evaluated independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input produces empty output.
    """
    return _assess(docs.select("doc_id", "text"), rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with cleaned text and all other columns preserved."""
    accepted_docs = _assess(alias_passthrough_columns(docs), rules).filter("kept")
    return restore_columns_with_text(accepted_docs, F.col("clean_text"), docs.columns)


def _assess(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = map_texts(
        docs,
        lambda: partial(_compute_metrics, rules),
        _METRICS_SCHEMA,
        docs.drop("text").columns,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_accepted = ~base_failed & (
        100 * F.col("lost_chars") <= rules.max_lost_percent * F.col("word_chars")
    )
    line_metrics_start = metrics.columns.index("n_punctuation_lines")
    return metrics.select(
        *metrics.columns[:line_metrics_start],
        base_failed.alias("base_failed"),
        is_accepted.alias("kept"),
        *metrics.columns[line_metrics_start:],
    )


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> list:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = list_offsets(lines_per_text)
    n_chars = pc.utf8_length(lines).to_numpy() - _count_bytes(lines, _WHITE_SPACE)
    line_words = Words.split(lines)
    failure_masks = [
        mask & (n_chars > 0)
        for mask in _check_line_rules(rules, lines, line_words, n_chars)
    ]
    failed = np.logical_or.reduce(failure_masks)
    doc_words = line_words._replace(offsets=line_words.offsets[offsets])
    return [
        np.diff(doc_words.offsets),
        segment_sums(n_chars, offsets),
        _count_bytes(texts, SYMBOLS),
        segment_sums(
            _duplicate_line_mask(Words.of(lines, offsets)) & (n_chars > 0), offsets
        ),
        _count_repeated_words(doc_words, rules.repeat_window),
        *(segment_sums(mask, offsets) for mask in failure_masks),
        segment_sums(n_chars * failed, offsets),
        pc.binary_join(
            to_list_array(
                lines.filter(~failed),
                lengths_to_offsets(segment_sums(~failed, offsets)),
            ),
            "\n",
        ),
    ]


def _check_line_rules(
    rules: QualityRules, lines: pa.Array, words: Words, n_chars: np.ndarray
) -> list[np.ndarray]:
    """Return masks of the lines that fail the punctuation, navigation and boilerplate rules, in that order."""

    def matches_regex(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
            zero_copy_only=False
        )

    is_symbol_heavy = _count_bytes(lines, _DECORATIONS) > np.maximum(
        rules.max_decoration_share * n_chars, 2
    )
    is_fragment = (n_chars <= rules.max_fragment_chars) & ~matches_regex(_SENTENCE_END)
    n_items = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy() + 1
    is_menu = (n_items >= 3) & (n_chars <= rules.max_menu_item_chars * n_items)
    is_notice = (n_chars <= rules.max_notice_chars) & matches_regex(_NOTICES)
    n_consecutive_repeats = segment_sums(
        ~(run_start_mask(words.codes) | run_start_mask(parent_indices(words.offsets))),
        words.offsets,
    )
    is_keyword_stuffed = n_consecutive_repeats > np.maximum(
        rules.max_stutter_share * np.diff(words.offsets), 2
    )
    return [
        is_symbol_heavy | is_fragment,
        is_menu | matches_regex(rf"^\PL*({_MENU_LABELS})\PL*$"),
        is_notice | is_keyword_stuffed,
    ]


def _count_bytes(strings: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = raw_bytes(strings)
    match_mask = data.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(match_mask, bool)), offsets)
    )


def _duplicate_line_mask(lines: Words) -> np.ndarray:
    is_duplicate = np.ones(len(lines.codes), bool)
    is_duplicate[
        np.unique(
            parent_indices(lines.offsets) * len(lines.distinct) + lines.codes,
            return_index=True,
        )[1]
    ] = False
    return is_duplicate


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    # Include the document index in each word's hash so identical n-grams in different documents don't match.
    word_hashes = mix64(
        (parent_indices(words.offsets) * len(words.distinct) + words.codes + 1).astype(
            np.uint64
        )
    )
    ngram_hashes, offsets = window_hashes(word_hashes, words.offsets, ngram_size)
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        counts[inverse] > 1
    ]
    is_repeated = np.zeros(len(word_hashes), bool)
    for i in range(ngram_size):
        is_repeated[repeat_starts + i] = True
    return segment_sums(is_repeated, words.offsets)
