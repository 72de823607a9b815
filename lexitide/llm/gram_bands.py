"""MinHash LSH keys for texts a few edits apart, wherever the edits occur, built with native Spark aggregations.

Each text is split into equal parts, and each part keeps its minimum character n-gram under several random
permutations (Broder, 1997). An edit changes only the n-grams that overlap it and barely shifts the others, so texts
share about a third of their MinHash values even if every tenth character differs. A *band* combines three MinHash
values from different parts.
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.operators.columns import with_column_no_pushdown

_GRAM_CHARS, _CHAR_BYTES = 5, 4
_PARTS, _MINIMA_PER_PART = 8, 16
_MINIMUM_BITS, _SKETCH_BITS = 16, 4
_HASH_MASK = (1 << 31) - 1
# The per-row group lookup costs more than hashing an n-gram, so batch several n-grams into each row.
_NGRAMS_PER_CHUNK = 6
# The pairwise offset differences are distinct, so two bands share at most one MinHash value.
_BAND_OFFSETS = (0, 1, 3)
N_BANDS = _PARTS * _MINIMA_PER_PART
_PLANES = _MINIMUM_BITS // _SKETCH_BITS
_DIGIT_MASK = (1 << _SKETCH_BITS) - 1
_DIGITS_PER_LONG = 64 // _SKETCH_BITS
_LONGS_PER_PLANE = N_BANDS // _DIGITS_PER_LONG
_ORDERS_PER_LONG = _DIGITS_PER_LONG // _PARTS


def compute_ngram_minhash(texts: DataFrame) -> DataFrame:
    """Compute MinHash signatures as ``(node, sketch, ...)`` for distinct ``(node, text)`` rows.

    No shuffle is needed if the input is already partitioned by ``node``.

    A *plane* packs one hexadecimal digit of every MinHash value into longs. The sketch holds the text's ``length``
    and the lowest plane; the remaining columns hold the other planes, used by :func:`band_value`.
    """
    length = F.length("text")
    # Pad with spaces so the ends of the text get full n-gram coverage and every part has at least one n-gram.
    n_grams = F.greatest(length + _GRAM_CHARS - 1, F.lit(_PARTS))
    chars = F.encode(
        F.concat(F.lit(" " * (_GRAM_CHARS - 1)), "text", F.lit(" " * _PARTS)), "UTF-32"
    )
    padded = texts.select(
        "node", length.alias("length"), n_grams.alias("n_grams"), chars.alias("chars")
    )
    parts = padded.withColumn("part", F.explode(F.expr(f"sequence(0L, {_PARTS - 1}L)")))
    start, end = (
        F.expr(f"int(((part + {offset}) * n_grams + {_PARTS - 1}) DIV {_PARTS})")
        for offset in (0, 1)
    )
    chunks = parts.withColumn("last", end - 1).withColumn(
        "at", F.explode(F.sequence(start, "last", F.lit(_NGRAMS_PER_CHUNK)))
    )

    def hash_ngram(offset: int) -> Column:
        gram = F.expr(
            f"substring(chars, least(at + {offset}, last) * {_CHAR_BYTES} + 1, {_GRAM_CHARS * _CHAR_BYTES})"
        )
        return F.xxhash64("part", gram).bitwiseAND(_HASH_MASK).alias(f"hash{offset}")

    def build_minhash_sql(seed: int) -> str:
        multiplier = random.Random(seed).getrandbits(31) | 1
        return f"min(least({', '.join(f'(hash{n} * {multiplier}L) & {_HASH_MASK}' for n in range(_NGRAMS_PER_CHUNK))}))"

    ngram_hashes = chunks.select(
        "node", "length", "part", *map(hash_ngram, range(_NGRAMS_PER_CHUNK))
    )
    minhash_exprs = map(build_minhash_sql, range(_MINIMA_PER_PART))
    minhash_cols = (
        F.expr(f"hash({expr}) & {(1 << _MINIMUM_BITS) - 1} AS min{n}")
        for n, expr in enumerate(minhash_exprs)
    )
    by_part = ngram_hashes.groupBy("node", "length", "part").agg(*minhash_cols)

    def pack_digits(plane: int, long_idx: int) -> str:
        first_minhash = long_idx * _ORDERS_PER_LONG
        digits = (
            f"(min{first_minhash + n} >> {plane * _SKETCH_BITS}) & {_DIGIT_MASK}L"
            for n in range(_ORDERS_PER_LONG)
        )
        packed = " | ".join(
            f"(({digit}) << {n * _PARTS * _SKETCH_BITS})"
            for n, digit in enumerate(digits)
        )
        return f"bit_or(({packed}) << int(part * {_SKETCH_BITS})) AS digits{plane}_{long_idx}"

    long_indices = range(_LONGS_PER_PLANE)
    by_text = by_part.groupBy("node", "length").agg(
        *(F.expr(pack_digits(p, n)) for p in range(_PLANES) for n in long_indices)
    )
    sketch = F.struct(
        "length", *(F.col(f"digits0_{n}").alias(f"bits{n}") for n in long_indices)
    )
    return by_text.select(
        "node",
        sketch.alias("sketch"),
        *(_plane_column_name(p, n) for p in range(1, _PLANES) for n in long_indices),
    )


def band_value(band_col: str, bands: Sequence[int]) -> Column:
    """Return the value of the band indexed by column ``band_col``, reading only the columns needed for ``bands``."""
    long_indices = sorted({band // _DIGITS_PER_LONG for band in bands})
    shift = f"({band_col} % {_DIGITS_PER_LONG} * {_SKETCH_BITS})"
    mask = sum(_DIGIT_MASK << offset * _SKETCH_BITS for offset in _BAND_OFFSETS)

    def select_long(plane: int, offset: int) -> str:
        cases = (
            f"WHEN {band_col} < {(n + 1) * _DIGITS_PER_LONG} THEN {_plane_column_name(plane, n + offset)}"
            for n in long_indices
        )
        return f"(CASE {' '.join(cases)} END)"

    windows = (
        f"({select_long(p, 0)} >>> {shift}) | (({select_long(p, 1)} << 1) << (63 - {shift}))"
        for p in range(_PLANES)
    )
    return F.expr(
        " | ".join(
            f"((({window}) & {mask}) << {p * 64 // _PLANES})"
            for p, window in enumerate(windows)
        )
    )


def count_matching_minhashes(a: Column, b: Column) -> Column:
    """Count the MinHash values that match between two sketches. One in sixteen matches by chance."""
    low_bit_mask = sum(1 << n * _SKETCH_BITS for n in range(_DIGITS_PER_LONG))

    def count_mismatches(xor_bits: Column) -> Column:
        folded = xor_bits
        for shift in range(1, _SKETCH_BITS):
            folded = folded.bitwiseOR(F.shiftright(xor_bits, shift))
        return F.bit_count(folded.bitwiseAND(low_bit_mask))

    return N_BANDS - sum(
        count_mismatches(a[f"bits{n}"].bitwiseXOR(b[f"bits{n}"]))
        for n in range(_LONGS_PER_PLANE)
    )


def _plane_column_name(plane: int, long_idx: int) -> str:
    long_idx %= _LONGS_PER_PLANE
    return f"digits{plane}_{long_idx}" if plane else f"sketch.bits{long_idx}"
