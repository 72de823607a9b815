"""SimHash fingerprints of word sets (Charikar, 2002), built from aggregations that support Spark codegen.

A fingerprint bit is set if it is set in more than half of the word hashes. Several counters are packed into each
long, so one sum counts several bit positions. Chunks of words are first summed in narrow counters, which pack
densely, and the chunk totals are then summed in counters wide enough for any line. Adding a bias then sets a
counter's top bit if its count is a majority.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counter widths must evenly divide the number of bits used per long, and 60 has many divisors.
BITS_PER_LONG = 60
_NARROW, _WIDE_CHOICES = 5, (10, 15, 20, 30)
_WORDS_PER_CHUNK = (1 << _NARROW) - 1


def simhash(lines: DataFrame, max_words: int, n_longs: int) -> DataFrame:
    """Compute ``(node, sketch)`` for distinct ``(node, words)`` rows with 1 to ``max_words`` distinct words.

    ``sketch`` is a struct with fields ``bits0``, ``bits1`` and so on. Input that is already partitioned by
    ``node`` is not shuffled again.
    """
    counter_width = next(width for width in _WIDE_CHOICES if max_words < 1 << width)
    low_bits = _lowest_bits(counter_width)
    top_bit = counter_width - 1
    long_indices = range(n_longs)
    mask = low_bits * _WORDS_PER_CHUNK
    counters = (
        f"sum((run{bit % _NARROW} >> {bit - bit % _NARROW}) & {mask}L) AS line{bit}"
        for bit in range(counter_width)
    )
    bias = f"({(1 << top_bit) - 1} - sum(n_words) DIV 2) * {low_bits}L AS bias"
    majority = " | ".join(
        f"(((line{bit} + bias) & {low_bits << top_bit}L) >> {top_bit - bit})"
        for bit in range(counter_width)
    )
    return (
        _count_bits_per_chunk(lines, n_longs)
        .groupBy("node", "number")
        .agg(*map(F.expr, [bias, *counters]))
        .withColumn("bits", F.expr(majority))
        .groupBy("node")
        .agg(
            *(
                F.expr(f"bit_or(if(number = {n}, bits, 0)) AS bits{n}")
                for n in long_indices
            )
        )
        .select("node", F.struct(*(f"bits{n}" for n in long_indices)).alias("sketch"))
    )


def _count_bits_per_chunk(lines: DataFrame, n_longs: int) -> DataFrame:
    """Sum hash bits into narrow counters for each chunk of a line's distinct words.

    Returns one row per chunk and fingerprint long, where ``number`` is the index of the long.
    """
    long_indices = range(n_longs)
    shifts = range(_NARROW)
    low_bits = _lowest_bits(_NARROW)
    words = lines.select(
        "node", F.posexplode(F.array_distinct("words")).alias("index", "word")
    )
    words = words.selectExpr(
        "node", f"index DIV {_WORDS_PER_CHUNK} AS run", "xxhash64(word) AS hash"
    )
    words = words.selectExpr(
        "*", *(f"xxhash64({n}, hash) AS hash{n}" for n in long_indices)
    )
    counters = (
        F.expr(f"sum((hash{n} >> {shift}) & {low_bits}L) AS run{n}_{shift}")
        for n in long_indices
        for shift in shifts
    )
    chunk_counts = words.groupBy("node", "run").agg(
        F.count("*").alias("n_words"), *counters
    )
    # Unpivot to one row per long to keep the downstream generated code small enough for the JIT compiler.
    stack_args = [
        arg
        for n in long_indices
        for arg in (F.lit(n), *(f"run{n}_{shift}" for shift in shifts))
    ]
    stacked = F.stack(F.lit(n_longs), *stack_args).alias(
        "number", *(f"run{shift}" for shift in shifts)
    )
    return chunk_counts.select("node", "n_words", stacked)


def _lowest_bits(width: int) -> int:
    """Return a mask with the lowest bit of each ``width``-bit counter set."""
    return sum(1 << shift for shift in range(0, BITS_PER_LONG, width))
