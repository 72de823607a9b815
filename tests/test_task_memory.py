"""Tests for per-task memory usage when counting word neighbors in synthetic lines."""

import tracemalloc

import numpy as np
import pyarrow as pa

from lexitide.operators import shard_counts


def make_record_batches(lines: list[str], batch_size: int) -> list[pa.RecordBatch]:
    lengths = [line.count(" ") + 1 for line in lines]
    return pa.table(
        {"text": lines, "length": lengths, "copies": [1] * len(lines)}
    ).to_batches(batch_size)


def test_peak_memory_is_bounded_when_words_occur_on_every_line():
    batches = make_record_batches(
        [" ".join(f"w{n}" for n in range(20))] * 100_000, 10_000
    )
    tracemalloc.start()
    try:
        counts = np.concatenate(
            [
                ranked[3]
                for ranked in shard_counts.iter_ranked_pairs(batches, np.ones(1, bool))
            ]
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.tolist() == [100_000] * (20 * 19)
    assert peak_bytes < 45 * 2_000_000


def test_batch_of_long_lines_is_chunked_by_token_count():
    lines = [" ".join([f"w{n}"] * 50) for n in range(40)]
    chunks = [
        pa.concat_batches(list(chunk))
        for chunk in shard_counts.chunk_by_token_count(
            make_record_batches(lines, 30), 200
        )
    ]
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        lines[start : start + 4] for start in range(0, 40, 4)
    ]


def test_min_count_applies_after_summing_across_slices(monkeypatch):
    monkeypatch.setattr(shard_counts, "_CELLS_PER_SLICE", 4)
    batches = make_record_batches(["a b", "a c"] * 4 + ["a b"], 3)
    ranked = shard_counts.iter_ranked_pairs(batches, np.ones(1, bool), min_count=5)
    stripes = pa.concat_batches(list(map(shard_counts.as_stripes, ranked)))
    assert stripes.to_pydict() == {
        "word": ["a", "b"],
        "neighbors": ["b", "a"],
        "n": [5, 5],
    }


def test_large_batch_is_tokenized_in_slices(monkeypatch):
    slice_sizes = []
    original_split = shard_counts.pc.split_pattern

    def split_spy(texts, pattern):
        slice_sizes.append(texts.nbytes)
        return original_split(texts, pattern)

    monkeypatch.setattr(shard_counts.pc, "split_pattern", split_spy)
    stripes = make_record_batches([" ".join(f"w{n}" for n in range(2000))] * 1000, 1000)
    counts = np.concatenate(
        [ranked[3] for ranked in shard_counts.iter_ranked_pairs(stripes, None)]
    )
    assert counts.tolist() == [1000] * 1999
    assert max(slice_sizes) < 2_000_000 < sum(slice_sizes) / 5
