"""Tests for the ML models on synthetic data with known structure."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from lexitide import jobs
from tests.support import deliver, event_line, rows, write_library

SUBJECTS = ("sea", "law", "war")


def generate_subject_lines(rng: random.Random, subject: str, n_lines: int) -> list[str]:
    return [
        " ".join(["The", *(f"{subject}{rng.randrange(15)}" for _ in range(8))])
        for _ in range(n_lines)
    ]


def test_shared_contexts_yield_similar_embeddings_without_cooccurrence(spark, tmp_path):
    rng = random.Random(0)
    lines = [None, "", "solo"]
    for _ in range(3000):
        role = rng.randrange(8)
        before, word, after = rng.randrange(4), rng.randrange(3), rng.randrange(4)
        lines.append(f"before{role}x{before} role{role}x{word} after{role}x{after} the")
    vectors = dict(
        rows(
            jobs.word_embeddings(spark, write_library(tmp_path, [lines]), dimensions=16)
        )
    )
    assert len(vectors) == 8 * 11 + 1
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)
    for word in (word for word in vectors if word.startswith("role")):
        nearest = sorted(
            vectors, key=lambda other: -np.dot(vectors[word], vectors[other])
        )[:3]
        assert {other.split("x")[0] for other in nearest} == {word.split("x")[0]}


def test_embeds_vocabulary_smaller_than_embedding_dimension(spark, tmp_path):
    vectors = dict(
        rows(
            jobs.word_embeddings(
                spark, write_library(tmp_path, [["a b", "c c"]]), dimensions=8
            )
        )
    )
    assert np.linalg.norm([vectors[word] for word in "abc"], axis=1) == pytest.approx(
        1, abs=1e-5
    )


def test_topic_model_recovers_book_subjects(spark, tmp_path):
    rng = random.Random(0)
    books = [
        generate_subject_lines(rng, SUBJECTS[book_id % 3], 30) for book_id in range(18)
    ]
    books += [
        generate_subject_lines(rng, "sea", 15) + generate_subject_lines(rng, "law", 15),
        [None, "..."],
    ]
    topic_rows = rows(
        jobs.book_topics(spark, write_library(tmp_path, books), n_topics=3)
    )
    shares = np.array([share for _, _, share, _ in topic_rows]).reshape(20, 3)
    subjects = [
        {word[:3] for word in top_words.split()} for *_, top_words in topic_rows[:3]
    ]
    shares = shares[:, [subjects.index({subject}) for subject in SUBJECTS]]
    assert shares.sum(axis=1) == pytest.approx(1)
    assert shares == pytest.approx(
        np.array([*np.tile(np.eye(3), (6, 1)), [0.5, 0.5, 0], [1 / 3] * 3]), abs=0.05
    )


def test_topic_model_recovers_subjects_with_only_rare_words(spark, tmp_path):
    rng = random.Random(1)
    common_line = " ".join(f"c{n}" for n in range(10_500))
    books = [
        generate_subject_lines(rng, SUBJECTS[book_id % 2], 400) for book_id in range(4)
    ] + [[common_line]] * 6
    topic_rows = rows(
        jobs.book_topics(
            spark, write_library(tmp_path, books), n_topics=6, iterations=8
        )
    )
    dominant_topics = [
        max(topic_rows[6 * book_id : 6 * book_id + 6], key=lambda row: row[2])
        for book_id in range(4)
    ]
    assert [
        {word[:3] for word in top_words.split()} for *_, top_words in dominant_topics
    ] == [{"sea", "the"}, {"law", "the"}] * 2


def test_models_handle_empty_vocabulary(spark, tmp_path):
    source = write_library(tmp_path, [[None]])
    assert rows(jobs.word_embeddings(spark, source)) == []
    assert rows(jobs.book_topics(spark, source, n_topics=2, iterations=1)) == [
        (0, 0, 0.5, ""),
        (0, 1, 0.5, ""),
    ]


def make_violent_event_lines(counts: Counter) -> list[str]:
    return [
        event_line(f"{week:%Y%m%d}", root="19", country=country)
        for country, week in counts.elements()
    ]


def test_forecast_beats_naive_baseline_without_data_leakage(spark, tmp_path):
    rng = np.random.default_rng(0)
    weeks = [date(2024, 3, 28) - timedelta(weeks=offset) for offset in range(30)]
    counts = Counter(
        {
            (f"c{rate}", week): int(rng.poisson(rate))
            for rate in range(1, 21)
            for week in weeks
        }
    )
    counts += Counter(
        {
            ("quiet", date(2015, 1, 1)): 3,
            ("new", date(2024, 3, 14)): 5,
            ("", date(2024, 1, 4)): 9,
        }
    )
    forecast_rows = rows(
        jobs.violence_forecast(
            spark, deliver(tmp_path, "a.tsv", ["", *make_violent_event_lines(counts)])
        )
    )

    countries = sorted({country for country, _ in counts} - {"new", ""})
    assert [row[:4] for row in forecast_rows] == [
        (c, week, counts[c, week], counts[c, week - timedelta(weeks=1)])
        for c in countries
        for week in sorted(weeks[:4])
    ]
    actual, baseline, forecast = np.array([row[2:] for row in forecast_rows]).T
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) < np.linalg.norm(baseline - actual)

    spike_lines = make_violent_event_lines(Counter({("c5", date(2024, 3, 14)): 500}))
    revised_rows = rows(
        jobs.violence_forecast(spark, deliver(tmp_path, "b.tsv", spike_lines))
    )
    before, after = (
        [row[4] for row in run if row[1] <= date(2024, 3, 14)]
        for run in (forecast_rows, revised_rows)
    )
    assert after == pytest.approx(before)


def test_clustering_recovers_place_types_and_centroids(spark, tmp_path):
    rng = random.Random(0)
    root_codes = {
        f"type{place_type} place{n}": [4 * place_type + 1] * 20
        + [rng.randrange(1, 21) for _ in range(5)]
        for place_type in range(5)
        for n in range(8)
    }
    lines = [
        event_line("20240109", place=place, root=f"{root:02d}")
        for place in root_codes
        for root in root_codes[place]
    ]
    lines += [
        event_line("20240109", place="small", root=root)
        for root in ["01"] * 9 + ["1", "21", ""]
    ]
    assignments = rows(
        jobs.place_profile_clusters(
            spark, deliver(tmp_path / "in", "a.tsv", lines), str(tmp_path / "out")
        )
    )

    assert [row[:2] for row in assignments] == [
        (place, 25) for place in sorted(root_codes)
    ]
    assert sorted(
        cluster
        for _, cluster in {(place[:5], cluster) for place, _, cluster, _ in assignments}
    ) == [0, 1, 2, 3, 4]
    profiles = {
        place: np.bincount(roots, minlength=21)[1:] / 25
        for place, roots in root_codes.items()
    }
    centroids = dict(
        rows(
            spark.read.parquet(str(tmp_path / "out" / "mean_profiles")).select(
                "cluster", "mean_profile"
            )
        )
    )
    for place, _, cluster, distance in assignments:
        expected_centroid = np.mean(
            [profiles[other] for other in profiles if other[:5] == place[:5]], axis=0
        )
        assert centroids[cluster] == pytest.approx(expected_centroid)
        assert distance == pytest.approx(
            np.linalg.norm(profiles[place] - expected_centroid)
        )


def test_identical_profiles_share_a_cluster_on_small_input(spark, tmp_path):
    lines = [
        event_line("20240109", place=place, root=root)
        for place, root in (("a", "01"), ("b", "01"), ("c", "19"))
    ]
    a, b, c = rows(
        jobs.place_profile_clusters(spark, deliver(tmp_path, "a.tsv", lines * 10))
    )
    assert a[2] == b[2] != c[2]
    assert a[3] == b[3] == c[3] == 0
