"""Column expressions for an exact Levenshtein threshold check and upper bounds that are cheap on long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitide.llm.documents import bind_once

_MIN_PIECE_CHARS, _ANCHOR_CHARS = 64, 16
# Up to this threshold, computing the exact distance costs about as much as searching for anchors.
_LOW_LIMIT = 256
_BANDED_LEVENSHTEIN = "org.apache.commons.lang3.StringUtils", "getLevenshteinDistance"
_SUPPLEMENTARY_CHAR_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def within_distance(a: Column, b: Column, limit: Column) -> Column:
    """Check whether the Levenshtein distance between two texts is at most ``limit``.

    The exact distance takes quadratic time, so it is only computed when the cheaper upper bounds are
    inconclusive, and only after stripping the common prefix and suffix.
    """

    def is_within_limit(pair: Column) -> Column:
        bound_within_limit = (pair.limit > _LOW_LIMIT) & (
            anchored_distance(pair.a, pair.b, pair.limit) <= pair.limit
        )
        return F.when(bound_within_limit, True).otherwise(
            _bounded_levenshtein(pair.a, pair.b, pair.limit) >= 0
        )

    return F.when(replacement_distance(a, b) <= limit, True).otherwise(
        bind_once(_strip_common_affixes(a, b, limit), is_within_limit)
    )


def _bounded_levenshtein(a: Column, b: Column, limit: Column) -> Column:
    """Return the Levenshtein distance, or -1 if it exceeds ``limit``.

    Spark's implementation rescans one text from the start for each character of the other, regardless of the
    limit. The Commons Lang version bundled with Spark only computes a diagonal band, but it counts UTF-16
    code units rather than code points, so texts with supplementary characters fall back to Spark's.
    """
    utf16_distance = F.java_method(*map(F.lit, _BANDED_LEVENSHTEIN), a, b, limit).cast(
        "int"
    )
    code_point_distance = F.call_function("levenshtein", a, b, limit)
    return F.when(
        F.concat(a, b).rlike(_SUPPLEMENTARY_CHAR_PATTERN), code_point_distance
    ).otherwise(utf16_distance)


def _strip_common_affixes(a: Column, b: Column, limit: Column) -> Column:
    """Return an ``(a, b, limit)`` struct with the common prefix and suffix removed, which preserves the distance."""
    min_len = F.least(F.length(a), F.length(b))

    def trim(prefix_len: Column, suffix_len: Column) -> Column:
        rest_a, rest_b = (
            text.substr(prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (a, b)
        )
        return F.struct(rest_a.alias("a"), rest_b.alias("b"), limit.alias("limit"))

    def find_suffix_and_trim(prefix_len: Column) -> Column:
        return bind_once(
            _binary_search_max(
                min_len - prefix_len, lambda n: b.endswith(F.right(a, n))
            ),
            lambda suffix_len: trim(prefix_len, suffix_len),
        )

    return bind_once(
        _binary_search_max(min_len, lambda n: b.startswith(F.left(a, n))),
        find_suffix_and_trim,
    )


def _binary_search_max(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest integer in ``[0, upper_bound]`` that satisfies ``predicate``.

    The predicate must be monotonic: if it holds for a value, it must hold for all smaller values.
    """

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (candidate <= upper_bound) & predicate(candidate), candidate
        ).otherwise(acc)

    return F.aggregate(
        F.sequence(F.length(F.bin(upper_bound)) - 1, F.lit(0)), F.lit(0), try_set_bit
    )


def replacement_distance(a: Column, b: Column) -> Column:
    """Compute an upper bound on the edit distance by aligning words by position and replacing each mismatch."""

    def word_cost(x: Column, y: Column) -> Column:
        return F.when(x == y, 0).otherwise(F.greatest(F.length(x), F.length(y)) + 1)

    return F.aggregate(
        F.zip_with(F.split(a, " "), F.split(b, " "), word_cost),
        F.lit(0),
        lambda acc, cost: acc + cost,
    )


def anchored_distance(a: Column, b: Column, limit: Column) -> Column:
    """Compute an upper bound on the Levenshtein distance in subquadratic time using anchored alignment.

    The shorter text is processed in chunks. The characters following each chunk serve as an anchor, which is
    searched for near its expected position in the longer text and marks the end of the span aligned with
    that chunk. If the running edit count exceeds ``limit``, the remaining chunks are skipped and the result is null.
    """

    def align_chunks(pair: Column) -> Column:
        def find_anchor(probe: Column, expected: Column, radius: Column) -> Column:
            start = F.greatest(expected - radius, F.lit(0))
            match_pos = F.instr(
                pair.long.substr(start + 1, expected - start + radius + _ANCHOR_CHARS),
                probe,
            )
            return F.when(match_pos > 0, start + match_pos - 1)

        def align_chunk(acc: Column, start: Column) -> Column:
            probe = pair.short.substr(start + pair.piece + 1, F.lit(_ANCHOR_CHARS))
            expected = F.least(acc.end + pair.piece, pair.n_long)
            anchors = (
                find_anchor(probe, expected, radius)
                for radius in (F.lit(0), pair.piece, pair.limit)
            )
            end = F.when(
                start + pair.piece < pair.n_short, F.coalesce(*anchors, expected)
            ).otherwise(pair.n_long)
            chunk = pair.short.substr(start + 1, pair.piece)
            return F.when(
                acc.edits <= pair.limit,
                bind_once(end, lambda end_pos: add_chunk_edits(acc, chunk, end_pos)),
            )

        def add_chunk_edits(acc: Column, chunk: Column, end: Column) -> Column:
            target_span = pair.long.substr(
                acc.end + 1, F.greatest(end - acc.end, F.lit(0))
            )
            edits = F.when(chunk == target_span, 0).otherwise(
                F.levenshtein(chunk, target_span)
            )
            backtrack_cost = F.greatest(acc.end - end, F.lit(0))
            return F.struct(
                end.alias("end"), (acc.edits + edits + backtrack_cost).alias("edits")
            )

        chunk_starts = F.sequence(
            F.lit(0), F.greatest(pair.n_short - 1, F.lit(0)), pair.piece
        )
        return F.aggregate(
            chunk_starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("edits")),
            align_chunk,
        ).edits

    lengths = F.length(a), F.length(b)
    in_order = (lengths[0] < lengths[1]) | (lengths[0] == lengths[1]) & (a <= b)
    fields = {
        "short": F.when(in_order, a).otherwise(b),
        "long": F.when(in_order, b).otherwise(a),
        "n_short": F.least(*lengths),
        "n_long": F.greatest(*lengths),
        "piece": F.greatest(
            F.sqrt(F.least(*lengths)).cast("int"), F.lit(_MIN_PIECE_CHARS)
        ),
        "limit": limit,
    }
    return bind_once(
        F.struct(*(value.alias(name) for name, value in fields.items())), align_chunks
    )
