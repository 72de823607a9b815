"""Tests for the word jobs on small corpora with hand-computed results."""

import pytest

from lexitide import jobs
from tests.support import rows, write_library


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given books. Book IDs start at 0 and line numbers start at 1."""
    return lambda job, *books: rows(job(spark, write_library(tmp_path, books)))


def test_follower_counts_by_distance(run):
    assert run(jobs.follower_counts_by_distance, ["a b a b c", "d"]) == [
        ("a", "a", 0, 1, 0, 1),
        ("a", "b", 2, 0, 1, 3),
        ("a", "c", 0, 1, 0, 1),
        ("b", "a", 1, 0, 0, 1),
        ("b", "b", 0, 1, 0, 1),
        ("b", "c", 1, 0, 1, 2),
    ]


def test_neighbor_lists(run):
    assert run(jobs.neighbor_lists, ["a b a b", "solo"]) == [
        ("a", 2, 3, "b:2 a:1"),
        ("b", 2, 3, "a:2 b:1"),
    ]


def test_word_frequencies(run):
    assert run(jobs.word_frequencies, ["b B a", "b"], ["a", "c a"]) == [
        ("a", 3, 3, 2, 1),
        ("b", 3, 2, 1, 2),
        ("c", 1, 1, 1, 3),
    ]


def test_word_pair_pmi_requires_five_lines_and_positive_pmi(run):
    lines = ["the b a b"] * 5 + ["the c d"] * 4 + ["the"] * 11 + ["..."]
    assert run(jobs.word_pair_pmi, lines) == [("a", "b", 5, 2.0)]


def test_successor_probabilities(run):
    assert run(jobs.successor_probabilities, ["a b a b", "a b", "a c"]) == [
        ("a", "b", 3, 0.75),
        ("a", "c", 1, 0.25),
        ("b", "a", 1, 1.0),
    ]


def test_successor_examples_reference_first_occurrence(run):
    assert run(jobs.successor_examples, ["a b", "", "a c"], ["a c"]) == [
        ("a", "c", 2, 1, 0, 3)
    ]


def test_top_phrase_successors(run):
    assert run(
        jobs.top_phrase_successors, ["a b z", "a b z", "a b d", "a b c e", "a b"]
    ) == [
        ("a", "b", "c", 1, 2),
        ("a", "b", "d", 1, 3),
        ("a", "b", "z", 2, 1),
        ("b", "c", "e", 1, 1),
    ]


def test_paragraphs_end_at_lines_without_tokens_and_at_book_boundaries(run):
    assert run(jobs.paragraph_top_successors, ["a b a", "b", "--", "c"], ["d"]) == [
        ("a", "b", 2, 1, 1),
        ("b", "a", 1, 0, 1),
    ]


def test_book_key_phrases_break_score_ties_by_count(run):
    assert run(jobs.book_key_phrases, ["x y"] * 4 + ["a b"] * 2 + ["c d"], ["x y"]) == [
        (0, "a", "b", 2, 1, 2.0, 2),
        (0, "x", "y", 4, 2, 2.0, 1),
    ]


def test_likely_phrases_stop_at_repeated_word_or_ten_word_limit(run):
    phrases = run(jobs.likely_phrases, ["a b c d e f g h i j k", "x y x", "y z", "z z"])
    assert phrases[0] == ("a", "a b c d e f g h i j", 10)
    assert phrases[-4:] == [
        ("j", "j k", 2),
        ("x", "x y", 2),
        ("y", "y x", 2),
        ("z", "z", 1),
    ]


def test_next_word_model_holds_out_every_tenth_line(run):
    assert run(
        jobs.next_word_model, ["a b", "a b", "a c"], [*[""] * 9, "a b a c a d"]
    ) == [(1, 5, 2, 1, 2)]
