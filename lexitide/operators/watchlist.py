"""Match actor names against an ordered watchlist."""

from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.functions.events import ACTOR_NAMES
from lexitide.functions.values import nested_literal, is_one_of
from lexitide.operators.joins import skew_safe_join
from lexitide.operators.ranking import top_k

MAX_INLINE_ENTRIES = 2_000
# Names containing this substring, such as "air force" or "foreign minister", refer to offices rather than people.
BLOCKING_TEXT = "for"
MAX_HITS_PER_EVENT = 2

_ENTRIES_SCHEMA = "array<struct<entry_no: bigint, entry: string>>"


class Watchlist:
    """An ordered list of ``(entry_no, entry)`` rows. Entries are lower-case literals; duplicates are allowed.

    Lists of up to ``max_inline`` entries are inlined into the query plan, so matching needs no shuffle and
    supports streaming. Longer lists are matched with joins, which give the same results but are batch-only.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self.entries = entries.select("entry_no", "entry")
        head = self.entries.head(max_inline + 1)
        self.is_inline = len(head) <= max_inline
        self._inline = [row.asDict() for row in sorted(head)] if self.is_inline else []

    @classmethod
    def of_names(cls, spark: SparkSession, names: Sequence[str]) -> "Watchlist":
        """Create a watchlist from ``names``, lower-casing them and preserving their order."""
        entries = [
            {"entry_no": entry_no, "entry": name.lower()}
            for entry_no, name in enumerate(names, 1)
        ]
        return cls(
            spark.range(1, numPartitions=1).select(
                F.inline(nested_literal(entries, _ENTRIES_SCHEMA))
            )
        )

    def with_listed(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether ``input_col`` exactly matches an entry."""
        if self.is_inline:
            return df.withColumn(
                output_col,
                is_one_of(input_col, {item["entry"] for item in self._inline}),
            )
        lookup = self.entries.select(
            F.col("entry").alias(input_col), F.lit(True).alias(output_col)
        ).distinct()
        return (
            skew_safe_join(df, lookup, [input_col], "left")
            .fillna({output_col: False})
            .select(*df.columns, output_col)
        )

    def with_entries(
        self,
        df: DataFrame,
        text: Column,
        output_col: str,
        whole_word: bool = False,
        first: int | None = None,
    ) -> DataFrame:
        """Add ``output_col`` with the ``(entry_no, entry)`` items that occur in ``text``, in watchlist order.

        With ``whole_word``, a match must be delimited on each side by a space or the start or end of the text.
        ``first`` limits the number of matches returned.
        """
        delimiter = " " if whole_word else ""
        padded = (
            F.concat(F.lit(delimiter), text, F.lit(delimiter)) if delimiter else text
        )
        if self.is_inline:
            matched = df.withColumn(
                output_col, self._entries_in(padded, delimiter, first)
            )
        else:
            texts = df.withColumn("_text", padded)
            matched = skew_safe_join(
                texts,
                self._entries_by_text(texts, delimiter, first).toDF(
                    "_text", output_col
                ),
                ["_text"],
                "left",
            )
        return matched.select(
            *df.columns,
            F.coalesce(output_col, nested_literal([], _ENTRIES_SCHEMA)).alias(
                output_col
            ),
        )

    def with_hits(
        self,
        events: DataFrame,
        exclude_text: str = BLOCKING_TEXT,
        max_hits: int = MAX_HITS_PER_EVENT,
    ) -> DataFrame:
        """Add a ``hits`` column with each event's first ``max_hits`` matches as ``(entry_no, side, name)``.

        Entries are evaluated in watchlist order. An entry matches the first actor if that name contains the entry
        but not ``exclude_text``; otherwise the second actor is checked the same way. Word boundaries are ignored,
        and several entries can match the same actor.
        """
        matched = events
        for actor_col in ACTOR_NAMES:
            eligible_name = F.when(
                ~F.col(actor_col).contains(exclude_text), F.col(actor_col)
            )
            matched = self.with_entries(
                matched, eligible_name, f"in_{actor_col}", first=max_hits
            )
        actor1_matches, actor2_matches = (
            F.col(f"in_{actor_col}.entry_no") for actor_col in ACTOR_NAMES
        )

        def build_hit(entry_no: Column) -> Column:
            side = F.when(F.array_contains(actor1_matches, entry_no), 1).otherwise(2)
            return F.struct(
                entry_no.alias("entry_no"),
                side.alias("side"),
                F.elt(side, *ACTOR_NAMES).alias("name"),
            )

        hits = F.transform(
            F.slice(
                F.sort_array(F.array_union(actor1_matches, actor2_matches)), 1, max_hits
            ),
            build_hit,
        )
        return matched.select(*events.columns, hits.alias("hits"))

    def _entries_in(self, text: Column, delimiter: str, first: int | None) -> Column:
        """Find the longest entry at each position with one regex, then expand it to all entries that are its prefixes."""
        literals = [
            (delimiter + item["entry"] + delimiter, item) for item in self._inline
        ]
        prefix_map = {
            longest: [item for literal, item in literals if longest.startswith(literal)]
            for longest, _ in literals
        }
        if not prefix_map:
            return nested_literal([], _ENTRIES_SCHEMA)
        longest = F.regexp_extract_all(
            text,
            F.lit(
                f"(?=({_build_longest_match_regex(sorted(prefix_map, reverse=True))}))"
            ),
            1,
        )
        items = F.transform(
            longest,
            lambda literal: nested_literal(
                prefix_map, f"map<string, {_ENTRIES_SCHEMA}>"
            )[literal],
        )
        matches = F.array_distinct(F.sort_array(F.flatten(items)))
        return matches if first is None else F.slice(matches, 1, first)

    def _entries_by_text(
        self, df: DataFrame, delimiter: str, first: int | None
    ) -> DataFrame:
        """Explode each distinct text into its substrings of every entry length and join them to the watchlist."""
        entries = self.entries.withColumn(
            "piece", F.concat(F.lit(delimiter), "entry", F.lit(delimiter))
        )
        lengths = entries.agg(F.collect_set(F.length("piece"))).first()[0]
        substrings = (
            df.select("_text")
            .distinct()
            .withColumn("length", F.explode(nested_literal(lengths, "array<int>")))
            .filter("length <= length(_text)")
            .selectExpr(
                "_text",
                "explode(array_distinct(transform("
                "sequence(1, length(_text) - length + 1), start -> substr(_text, start, length)))) AS piece",
            )
        )
        matches = skew_safe_join(substrings, entries, ["piece"])
        if first is not None:
            matches = top_k(matches, ["_text"], ["entry_no"], first)
        return matches.groupBy("_text").agg(
            F.sort_array(F.collect_list(F.struct("entry_no", "entry")))
        )


def _build_longest_match_regex(literals: Sequence[str]) -> str:
    """Build a trie regex matching the longest of ``literals``, which must be distinct and sorted descending."""
    prefix = commonprefix(literals)
    escaped_prefix = "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in prefix
    )
    if len(literals) == 1:
        return escaped_prefix
    branches = groupby(
        (text[len(prefix) :] for text in literals), key=lambda suffix: suffix[:1]
    )
    return f"{escaped_prefix}(?:{'|'.join(_build_longest_match_regex(list(suffixes)) for _, suffixes in branches)})"
