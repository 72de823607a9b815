"""The step of co-occurrence counting that runs inside a task: adding up ``(text, copies)`` lines.

Words are numbered in code-point order. A *cell* packs a word's row and a neighbour's number into one
integer, so that counting is a sort. With the count packed between the two, ranking is another.
"""

import sys
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# These functions travel with the job, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A word's number, a line's number and a count's level each fit in 26 bits, which leaves 11 for the row.
_BITS = 26
_MASK = MAX_TOKENS = (1 << _BITS) - 1
_ROWS_PER_STEP = 1 << 11
# Small enough for the processor's cache.
_CELLS_PER_STEP = 1 << 17
_CELLS_PER_SLICE = 1 << 19
_BYTES_PER_SLICE = 1 << 20
_VISITS_PER_SLICE, _DENSE_ROWS = 1 << 11, 1 << 9

RankedPairs = tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]


def iter_ranked_pairs(
    lines: Iterable[pa.RecordBatch],
    shards: np.ndarray | None,
    k: int | None = None,
    min_count: int = 1,
    bitmap: np.ndarray | None = None,
) -> Iterator[RankedPairs]:
    """The vocabulary, and words, neighbours and counts in the order of a listing, some whole words at a time.

    A line counts for its words in the shards that ``shards`` marks, or without it for its first word only.
    A ``bitmap`` narrows the shards to the words whose hash has its bit set.
    """
    vocabulary, tokens, lengths, copies = _dictionary_encode(lines)
    pa.default_memory_pool().release_unused()
    starts = np.cumsum(lengths) - lengths
    if shards is None:
        visits = tokens[starts].astype(np.int64)
        lines_of_visits = np.arange(len(starts))
    else:
        counting = _is_in_shards(vocabulary, shards, bitmap)[tokens]
        visits = tokens[counting].astype(np.int64)
        lines_of_visits = _parent_indices(lengths)[counting]
    words, first_visit, visited = _sort_postings(visits, lines_of_visits)
    del visits, lines_of_visits

    def count_visits(first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        spans = lengths[visited[first:end]]
        weights = copies[visited[first:end]]
        owners = (
            np.searchsorted(first_visit[low:high], np.arange(first, end), side="right")
            - 1
        )
        met = (
            np.repeat(owners << _BITS, spans)
            | tokens[_concat_ranges(starts[visited[first:end]], spans)]
        )
        cells, counts = _value_counts(met)
        again = np.where(weights > 1, spans, 0)
        repeated = np.searchsorted(
            cells, met[_concat_ranges(np.cumsum(spans) - spans, again)]
        )
        np.add.at(counts, repeated, np.repeat(weights - 1, again))
        # Every word met itself once on each of its lines.
        firsts = _run_starts(owners)
        itself = owners[firsts] << _BITS | words[low + owners[firsts]]
        counts[np.searchsorted(cells, itself)] -= np.add.reduceat(weights, firsts)
        return cells, counts

    n_cells = np.add.reduceat(lengths[visited], first_visit[:-1])
    for low, high in _steps(n_cells, _CELLS_PER_STEP, _ROWS_PER_STEP):
        # A common word is on most lines, so even the visits of one step are taken in slices.
        offset = first_visit[low]
        slices = _steps(
            lengths[visited[offset : first_visit[high]]],
            _CELLS_PER_SLICE,
            _CELLS_PER_SLICE,
        )
        cells, counts = reduce(
            _merge_counts,
            (count_visits(offset + first, offset + end) for first, end in slices),
        )
        row, neighbors, counts = _rank(cells, counts, k, min_count)
        yield vocabulary, words[low + row], neighbors, counts


def chunk_by_token_count(
    lines: Iterable[pa.RecordBatch], max_tokens: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Consecutive runs of lines whose ``length`` adds up to at most ``max_tokens`` plus that of the last."""

    def numbered() -> Iterator[tuple[int, pa.RecordBatch]]:
        seen = 0
        for batch in lines:
            lengths = batch["length"].to_numpy().astype(np.int64)
            runs = (seen + np.cumsum(lengths) - lengths) // max(max_tokens, 1)
            seen += lengths.sum()
            yield from (
                (runs[low], batch[low:high])
                for low, high in pairwise([*_run_starts(runs), len(runs)])
            )

    return (
        (batch for _, batch in run) for _, run in groupby(numbered(), itemgetter(0))
    )


def count_common_neighbors(
    lines: Iterable[pa.RecordBatch], common: list[str]
) -> Iterator[pa.RecordBatch]:
    """``(word, cells, bound, load)``: each word's counts of up to 256 ``common`` neighbours, packed.

    No other neighbour counts more than ``bound``, which sums the most repeats of any other word on each of the
    word's lines. ``load`` is the length of those lines.
    """
    vocabulary, tokens, lengths, copies = _dictionary_encode(lines)
    column = (
        pc.index_in(vocabulary, pa.array(common, vocabulary.type))
        .fill_null(-1)
        .to_numpy()
    )
    columns, repeats, spans, bounds = _iter_common_word_counts(tokens, lengths, column)
    starts = np.cumsum(spans) - spans
    words, first_visit, visited = _sort_postings(
        tokens.astype(np.int64), _parent_indices(lengths)
    )
    for low, high in _steps(np.diff(first_visit), _VISITS_PER_SLICE, _DENSE_ROWS):
        sums = np.zeros((high - low, len(common)), np.int64)
        on_lines, firsts = (
            visited[first_visit[low] : first_visit[high]],
            first_visit[low:high] - first_visit[low],
        )
        rows = _parent_indices(np.diff(first_visit[low : high + 1])).astype(
            np.int64
        ) * len(common)
        for at in range(0, len(on_lines), _VISITS_PER_SLICE):
            some = on_lines[at : at + _VISITS_PER_SLICE]
            places = _concat_ranges(starts[some], spans[some])
            cells = (
                np.repeat(rows[at : at + _VISITS_PER_SLICE], spans[some])
                + columns[places]
            )
            np.add.at(
                sums.ravel(),
                cells,
                repeats[places] * np.repeat(copies[some], spans[some]),
            )
        weights, own = copies[on_lines], column[words[low:high]]
        sums[own >= 0, own[own >= 0]] -= np.add.reduceat(weights, firsts)[own >= 0]
        bound, load = (
            np.add.reduceat(values, firsts)
            for values in (bounds[on_lines] * weights, lengths[on_lines])
        )
        word = vocabulary.take(words[low:high])
        yield pa.record_batch(
            {"word": word, "cells": _pack_counts(sums), "bound": bound, "load": load}
        )


def best_common(
    common: list[str], k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """``(word, neighbors, settled, load)`` from :func:`common_sums` in order of words; ``common`` is sorted too.

    The ``k`` best common neighbours are ``settled`` as the word's list if no other can reach the last of them.
    """
    names = pa.array(common, pa.string())

    def choose(words: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
        (bound, load), sums, rows = (
            sums[:, -2:].T,
            sums[:, :-2].copy(),
            np.arange(len(words)),
        )
        best, counts = np.zeros((2, len(words), k), np.int64)
        for rank in range(k):
            best[:, rank] = sums.argmax(axis=1)
            counts[:, rank] = sums[rows, best[:, rank]]
            sums[rows, best[:, rank]] = 0
        items = pa.StructArray.from_arrays(
            [names.take(best[counts > 0]), counts[counts > 0]], ["neighbor", "n"]
        )
        lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum((counts > 0).sum(axis=1))).astype(np.int32), items
        )
        settled = (counts[:, -1] > bound) | (bound == 0)
        return pa.record_batch(
            {"word": words, "neighbors": lists, "settled": settled, "load": load}
        )

    # The last word of a slice may go on in the next, so its sums are held back.
    held_word = pa.array([], pa.string())
    held = np.zeros((0, len(common) + 2), np.int64)
    for part in (
        batch[at : at + _ROWS_PER_STEP]
        for batch in batches
        for at in range(0, len(batch), _ROWS_PER_STEP)
    ):
        encoded = pa.concat_arrays(
            [held_word, part["word"].cast(pa.string())]
        ).dictionary_encode()
        rows = encoded.indices.to_numpy()[len(held) :].astype(np.int64)
        sums = np.zeros((len(encoded.dictionary), held.shape[1]), np.int64)
        sums[: len(held)] = held
        sizes, columns, counts = _unpack_counts(part["cells"])
        np.add.at(
            sums.ravel(), np.repeat(rows * sums.shape[1], sizes) + columns, counts
        )
        np.add.at(sums[:, -2], rows, part["bound"].to_numpy())
        np.add.at(sums[:, -1], rows, part["load"].to_numpy())
        yield choose(encoded.dictionary[:-1], sums[:-1])
        held_word = encoded.dictionary[-1:]
        held = sums[-1:]
    yield choose(held_word, held)


def to_neighbor_lists(ranked: RankedPairs, piece_length: int) -> pa.RecordBatch:
    """``(word, offset, neighbors)``: each word's list, in pieces."""
    vocabulary, words, neighbors, counts = ranked
    firsts = np.flatnonzero(np.diff(words, prepend=-1))
    n_pieces = -(-np.diff(firsts, append=len(words)) // piece_length)
    offsets = _concat_ranges(np.zeros_like(n_pieces), n_pieces) * piece_length
    starts = np.repeat(firsts, n_pieces) + offsets
    items = pa.StructArray.from_arrays(
        [vocabulary.take(neighbors), counts], ["neighbor", "n"]
    )
    lists = pa.ListArray.from_arrays(
        np.append(starts, len(words)).astype(np.int32), items
    )
    return pa.record_batch(
        {"word": vocabulary.take(words[starts]), "offset": offsets, "neighbors": lists}
    )


def as_stripes(ranked: RankedPairs) -> pa.RecordBatch:
    """``(word, neighbors, n)``: a row for all of a word's neighbours that have one count, joined by spaces."""
    vocabulary, words, neighbors, counts = ranked
    starts = np.flatnonzero(np.diff(words, prepend=-1) | np.diff(counts, prepend=-1))
    lists = pa.ListArray.from_arrays(
        np.append(starts, len(words)).astype(np.int32), vocabulary.take(neighbors)
    )
    joined = pc.binary_join(lists, " ")
    return pa.record_batch(
        {
            "word": vocabulary.take(words[starts]),
            "neighbors": joined,
            "n": counts[starts],
        }
    )


def _dictionary_encode(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted vocabulary of space-joined lines, each token's place in it, and each line's length and copies."""
    chunks, lengths, copies = [], [], []
    for lines in _iter_text_slices(batches):
        tokens = pc.split_pattern(lines["text"], " ")
        chunks.append(tokens.flatten().dictionary_encode())
        lengths.append(pc.list_value_length(tokens).to_numpy().astype(np.int64))
        copies.append(np.array(lines["copies"]))
    if sum(map(len, chunks)) > MAX_TOKENS:
        raise ValueError(
            f"the lines are too long to be split into parts of at most {MAX_TOKENS} words"
        )
    chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    order = pc.sort_indices(chunks[0].dictionary).to_numpy()
    place = np.argsort(order).astype(np.int32)
    tokens = np.concatenate([place[chunk.indices.to_numpy()] for chunk in chunks])
    return (
        chunks[0].dictionary.take(order),
        tokens,
        np.concatenate(lengths),
        np.concatenate(copies),
    )


def _iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Splitting takes several times the text's memory, and a batch of stripes grows with the vocabulary."""
    for batch in batches:
        n_bytes = pc.binary_length(batch["text"]).to_numpy()
        yield from (
            batch[low:high]
            for low, high in _steps(n_bytes, _BYTES_PER_SLICE, _BYTES_PER_SLICE)
        )


def _iter_common_word_counts(
    tokens: np.ndarray, lengths: np.ndarray, column: np.ndarray
) -> Iterator[np.ndarray]:
    """The columns and repeats of the lines' common words, how many each line has, and its most repeats of another."""
    parts, ends = [], np.cumsum(lengths)
    for low, high in _steps(lengths, _CELLS_PER_STEP, _CELLS_PER_STEP):
        words = tokens[ends[low] - lengths[low] : ends[high - 1]]
        cells, repeats = _value_counts(
            _parent_indices(lengths[low:high]).astype(np.int64) << _BITS | words
        )
        lines = cells >> _BITS
        columns = column[cells & _MASK]
        is_common = columns >= 0
        bounds = np.zeros(high - low, np.int64)
        np.maximum.at(bounds, lines[~is_common], repeats[~is_common])
        spans = np.bincount(lines[is_common], minlength=high - low)
        parts.append(
            (
                columns[is_common].astype(np.uint8),
                repeats[is_common].astype(np.int32),
                spans,
                bounds,
            )
        )
    return map(np.concatenate, zip(*parts))


def _pack_counts(sums: np.ndarray) -> pa.Array:
    """Each row as two bytes for every hexadecimal digit that isn't 0: its column, then its place and value."""
    places = np.flatnonzero(sums.ravel() > 0)
    counts = sums.ravel()[places]
    n_digits = (np.frexp(counts)[1] + 3) // 4
    digit = _concat_ranges(np.zeros_like(places), n_digits)
    values = np.repeat(counts, n_digits) >> 4 * digit & 15
    rows, columns = np.divmod(
        np.repeat(places.astype(np.int32), n_digits)[values > 0], sums.shape[1]
    )
    codes = (columns | (digit << 12 | values << 8)[values > 0]).astype("<u2")
    offsets = (2 * np.searchsorted(rows, np.arange(len(sums) + 1))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sums), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
    )


def _unpack_counts(cells: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many digits each row of :func:`_pack` has, and their columns and amounts."""
    codes = np.frombuffer(b"".join(cells.to_numpy(zero_copy_only=False)), "<u2").astype(
        np.int64
    )
    return (
        pc.binary_length(cells).to_numpy() // 2,
        codes & 255,
        (codes >> 8 & 15) << 4 * (codes >> 12),
    )


def _is_in_shards(
    vocabulary: pa.Array, shards: np.ndarray, bitmap: np.ndarray | None
) -> np.ndarray:
    encoded = vocabulary.cast(pa.binary())
    pieces = (
        encoded[at : at + _ROWS_PER_STEP].to_pylist()
        for at in range(0, len(encoded), _ROWS_PER_STEP)
    )
    hashes = np.fromiter(
        (zlib.crc32(word) for piece in pieces for word in piece), np.int64
    )
    owned = shards[hashes % len(shards)]
    return (
        owned
        if bitmap is None
        else owned & (bitmap[hashes // 64 % len(bitmap)] >> hashes % 64 & 1 > 0)
    )


def _sort_postings(
    words: np.ndarray, lines: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words in order, where the visits of each start, and the lines visited. ``words`` is overwritten.

    A visit is a word and a line that counts for it. Each adds that line to the word's counts.
    """
    visits = words
    visits <<= _BITS
    visits |= lines
    visits.sort()
    is_new = np.ones(len(visits), bool)
    is_new[1:] = visits[1:] != visits[:-1]
    visited = visits.astype(np.int32)[is_new]
    visited &= _MASK
    visits >>= _BITS
    visitors = visits.astype(np.int32)[is_new]
    firsts = _run_starts(visitors)
    return visitors[firsts].astype(np.int64), np.append(firsts, len(visitors)), visited


def _steps(
    sizes: np.ndarray, max_size: int, max_items: int
) -> Iterator[tuple[int, int]]:
    """The bounds of runs of at most ``max_items`` items, no larger than ``max_size`` plus the last."""
    steps = (np.cumsum(sizes) - sizes) // max_size + np.arange(len(sizes)) // max_items
    return pairwise([*_run_starts(steps), len(sizes)])


def _merge_counts(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(cells, kind="stable")
    firsts = _run_starts(cells[order])
    return cells[order[firsts]], np.add.reduceat(counts[order], firsts)


def _rank(
    cells: np.ndarray, counts: np.ndarray, k: int | None, min_count: int
) -> tuple[np.ndarray, ...]:
    """The rows, neighbours and counts of the cells that are listed, by row, falling count and neighbour."""
    wanted = counts >= max(min_count, 1)
    if k is not None:
        # Most cells count 1. Those that come after k others of their row, besides its own word, can't win.
        rows = cells >> _BITS
        wanted[k + 1 :] &= (counts[k + 1 :] > 1) | (rows[k + 1 :] != rows[: -k - 1])
    cells, counts = cells[wanted], counts[wanted]
    values, levels = (
        np.unique(counts, return_inverse=True)
        if counts.max(initial=0) > _MASK
        else (None, counts)
    )
    ranked = np.sort(
        (cells >> _BITS) << 2 * _BITS | (_MASK - levels) << _BITS | cells & _MASK
    )
    if k is not None:
        ranked = np.append(
            ranked[:k], ranked[k:][ranked[k:] >> 2 * _BITS != ranked[:-k] >> 2 * _BITS]
        )
    levels = _MASK - (ranked >> _BITS & _MASK)
    return (
        ranked >> 2 * _BITS,
        ranked & _MASK,
        levels if values is None else values[levels],
    )


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _parent_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    indexes = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indexes += np.arange(len(indexes))
    return indexes
