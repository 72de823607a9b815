"""Joins that handle skewed keys by broadcasting or salting.

A DataFrame is called *stored* here if it is read from files without a shuffle: a table, or the result of
``materialize`` or ``checkpoint``. It is cheap to read again, and a retried task sees the same rows in
the same order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from lexitide.session import get_broadcast_threshold, get_shuffle_partitions
from lexitide.sources.scratch import checkpoint_with_metrics, materialize

SALT_COLUMN = "_salt"
# One task joins this many rows in a fraction of a second, so keys with fewer rows are not worth salting.
MIN_HOT_ROWS = 100_000
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Salting:
    """Salts hot join keys across all partitions and replicates the matching rows on the other side."""

    on: tuple[str, ...]
    hot_hashes: tuple[int, ...]
    parts: int
    n_rows: int

    @classmethod
    def measure(cls, stored: DataFrame, on: Sequence[str]) -> "Salting":
        """Detect hot keys, which exceed half the average partition's row count; there are fewer than ``parts``."""
        n_buckets = 2 * get_shuffle_partitions(stored.sparkSession)
        n_rows = stored.count()
        threshold = max(n_rows / n_buckets, MIN_HOT_ROWS)
        hot_keys = (
            stored.groupBy(F.xxhash64(*on))
            .count()
            .filter(F.col("count") > threshold)
            .collect()
            if n_rows > threshold
            else []
        )
        return cls(
            tuple(on), tuple(key_hash for key_hash, _ in hot_keys), n_buckets, n_rows
        )

    @property
    def keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.on, SALT_COLUMN] if self.hot_hashes else list(self.on)

    def scatter(self, stored: DataFrame) -> DataFrame:
        """Salt the skewed side. The salt depends on row position, so even duplicate rows are distributed."""
        if not self.hot_hashes:
            return stored
        return stored.withColumn(
            SALT_COLUMN,
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), self._parts_of_key()),
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of the lookup side once per salt value of its key."""
        if not self.hot_hashes:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._parts_of_key() - 1))
        )

    def _parts_of_key(self) -> Column:
        return (
            F.when(F.xxhash64(*self.on).isin(*self.hot_hashes), self.parts)
            .otherwise(1)
            .cast("long")
        )


@dataclass(frozen=True)
class Lookup:
    """A stored lookup table of known size, reusable across joins with skewed DataFrames."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and compare its estimated size with the session's broadcast threshold."""
        stored, metrics = checkpoint_with_metrics(
            df, bytes=F.sum(_estimate_row_bytes(df.schema))
        )
        return cls(
            stored, (metrics["bytes"] or 0) <= get_broadcast_threshold(df.sparkSession)
        )

    def named(self, *columns: str) -> "Lookup":
        """Return this lookup with its columns renamed."""
        return Lookup(self.table.toDF(*columns), self.fits_broadcast)

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner", stored: bool = False
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, broadcasting the lookup if it fits and salting otherwise.

        Salting reads ``df`` more than once, so it is materialized first unless ``stored`` is true.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), list(on), how)
        if not stored:
            df = materialize(df)
        salting = Salting.measure(df, on)
        return (
            salting.scatter(df)
            .join(salting.replicate(self.table).hint("merge"), salting.keys, how)
            .drop(SALT_COLUMN)
        )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, whose join keys may be arbitrarily skewed."""
    return Lookup.of(lookup_df).join_to(df, on, how, stored)


def with_group_totals(
    stored: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each stored row. Unlike a window, this never shuffles a whole group to one task."""
    totals = stored.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    # Wrap the keys in a struct to make the join null-safe.
    group_key = F.struct(*by).alias("_group")
    return skew_safe_join(
        stored.select("*", group_key),
        totals.select(group_key, *aggregates),
        ["_group"],
        stored=True,
    ).drop("_group")


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed size of a row in bytes."""
    variable_width_types = StringType | BinaryType | ArrayType | StructType
    variable_width_columns = (
        field.name
        for field in schema
        if isinstance(field.dataType, variable_width_types)
    )
    lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in variable_width_columns
    )
    return sum(lengths, F.lit(_FIELD_BYTES * (len(schema) + 1)).cast("long"))
