"""Tests comparing sketch-based estimates with exact counts."""

import random
from collections import Counter, defaultdict
from datetime import date

from lexitide import jobs
from tests.support import (
    count_cooccurrence,
    deliver,
    event_line,
    rows,
    split_words,
    write_library,
)

WEEKS = {
    "20240104": date(2024, 1, 4),
    "20240110": date(2024, 1, 4),
    "20240111": date(2024, 1, 11),
}


def sample_long_tailed(rng: random.Random, n_values: int) -> int:
    return int(n_values ** rng.random())


def generate_library_lines() -> list[str | None]:
    rng = random.Random(3)
    lines = [
        " ".join(f"w{sample_long_tailed(rng, 9000)}" for _ in range(10))
        for _ in range(3000)
    ]
    return [*lines, None, "", "solo", "w1", "echo, Echo!", "just two", "just two"]


def test_neighbor_counts_are_within_tolerance_and_line_counts_are_exact(
    spark, tmp_path
):
    lines = generate_library_lines()
    n_neighbors = Counter(word for word, _ in count_cooccurrence(lines))
    n_lines = Counter(word for line in lines for word in set(split_words(line)))
    actual = rows(
        jobs.approx_neighbor_counts(
            spark, write_library(tmp_path, [lines[:100], lines[100:]])
        )
    )
    assert [row[:2] for row in actual] == [
        (word, n_lines[word]) for word in sorted(n_neighbors)
    ]
    assert all(
        abs(estimate - n_neighbors[word]) <= 0.06 * n_neighbors[word]
        for word, _, estimate in actual
    )


def test_pruning_preserves_all_frequent_pairs(spark, tmp_path):
    lines = [*generate_library_lines(), "once " + "refrain " * 900]
    counts = count_cooccurrence(lines)
    total = counts.total()
    expected = sorted((*pair, n) for pair, n in counts.items() if n * 500 >= total)
    assert ("once", "refrain", 900) in expected
    assert (
        rows(
            jobs.approx_frequent_pairs(
                spark, write_library(tmp_path, [lines]), one_in=500
            )
        )
        == expected
    )


def test_distinct_actors_by_week_and_overall(spark, tmp_path):
    rng = random.Random(1)
    lines = ["", event_line("DAY", name1="a", country="AA")]
    names_by_group = defaultdict(list)
    for _ in range(6000):
        day = rng.choice(list(WEEKS))
        country = rng.choice(["aa", "aa", "aa", "bb", ""])
        actors = [rng.choice(["", f"n{rng.randrange(4000)}"]) for _ in range(2)]
        lines.append(
            event_line(day, name1=actors[0].upper(), name2=actors[1], country=country)
        )
        for week in (WEEKS[day], None) if country else ():
            names_by_group[country, week] += filter(None, actors)
    actual = rows(jobs.approx_distinct_actors(spark, deliver(tmp_path, "a.tsv", lines)))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(names) for group, names in names_by_group.items()
    }
    assert all(
        abs(row[3] / len(set(names_by_group[row[:2]])) - 1) <= 0.05 for row in actual
    )


def test_mention_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(2)
    large_sample = [sample_long_tailed(rng, 10**6) for _ in range(20_000)]
    mentions_by_root = {
        "19": large_sample,
        "": [-2, 7],
        "04": [2**31 - 1],
        "14": list(range(150)),
    }
    lines = [
        event_line("20240104", root=root, mentions=value)
        for root in mentions_by_root
        for value in [*mentions_by_root[root], "n/a"]
    ]
    actual = rows(
        jobs.approx_mention_quantiles(spark, deliver(tmp_path, "a.tsv", lines))
    )
    assert {row[1]: row[2] for row in actual} == {
        root: len(values) for root, values in mentions_by_root.items()
    }
    for _, root, n, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in mentions_by_root[root]
            assert (
                sum(value <= quantile for value in mentions_by_root[root])
                >= (probability - 0.005) * n
            )
            assert (
                sum(value < quantile for value in mentions_by_root[root])
                <= (probability + 0.005) * n
            )


def test_top_actors_stay_within_error_bounds_across_batches_and_restarts(
    spark, tmp_path
):
    rng = random.Random(4)
    counts = defaultdict(Counter)
    for batch_id in range(3):
        lines = ["", event_line("20240104")]
        for _ in range(8000):
            day = rng.choice(list(WEEKS))
            actors = (f"n{sample_long_tailed(rng, 300)}", f"rare{rng.randrange(10**6)}")
            lines.append(event_line(day, name1=actors[0], name2=actors[1]))
            counts[WEEKS[day]].update(actors)
        source = deliver(tmp_path / "in", f"{batch_id}.tsv", lines)
        actual = rows(
            jobs.stream_approx_top_actors(spark, source, str(tmp_path / "out"))
        )
    for week, name, estimate, week_total in actual:
        assert week_total == counts[week].total()
        assert counts[week][name] >= 0.005 * week_total
        assert abs(estimate - counts[week][name]) <= 0.0025 * week_total
    thresholds = {week: 0.01 * counts[week].total() for week in counts}
    heavy_hitters = {
        (week, name)
        for week in counts
        for name, n in counts[week].items()
        if n >= thresholds[week]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
