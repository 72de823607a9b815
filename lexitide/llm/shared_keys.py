"""Find the few duplicate keys in a very large dataset, shuffling only eight bytes per key.

Shuffling and grouping a row costs far more than the long it contains. Each key's high bits and its member id
are therefore packed into a single long (an *entry*), and entries are shuffled in large arrays, grouped by key
modulo the number of arrays. Sorting an array makes the members of each key adjacent.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.operators.columns import with_column_no_pushdown
from lexitide.session import get_shuffle_partitions, using_settings

_SLOTS_PER_TASK, _LISTS_PER_TASK = 1_000_000, 16
# Collected arrays cannot spill to disk, so keep partitions small on both sides of the shuffle.
_SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
# Whole-stage codegen reads an array in place; without it, the array would be copied once per entry.
_CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}
_SLICE_SIZES = (2, 3, 4, 8, 16, 64, 256, 1024, 4096)


@contextmanager
def shared_buckets(
    slots: DataFrame, n_slots: int, member_bits: int
) -> Iterator[DataFrame]:
    """Yield a ``(bucket, members)`` DataFrame for the keys that occur in multiple ``(key, member)`` rows.

    Keys are 64-bit hashes, and members are integers that fit in ``member_bits`` bits. ``members`` is sorted.
    A key's members always end up in the same bucket, but two keys can occasionally collide. Evaluate the
    DataFrame inside the ``with`` block, where the Spark settings that size its partitions apply.
    """
    n_partitions = max(
        get_shuffle_partitions(slots.sparkSession), math.ceil(n_slots / _SLOTS_PER_TASK)
    )
    n_lists = n_partitions * _LISTS_PER_TASK
    key_mask = -1 << member_bits
    entry = F.col("key").bitwiseAND(key_mask).bitwiseOR(F.col("member"))
    entries = slots.select(
        F.pmod("key", F.lit(n_lists)).alias("list"), entry.alias("entry")
    )
    entry_lists = entries.groupBy("list").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    matching_entries = F.filter(
        "stretch", lambda packed: packed.bitwiseAND(key_mask) == F.col("key")
    )
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(n_lists + 1),
    }
    with using_settings(
        slots.sparkSession, _SMALL_PARTITIONS_CONF | _CODEGEN_CONF | settings
    ):
        yield _slice_shared_keys(entry_lists, key_mask).select(
            F.xxhash64("list", "key").alias("bucket"),
            F.transform(
                matching_entries, lambda packed: packed.bitwiseAND(~key_mask)
            ).alias("members"),
        )


def _slice_shared_keys(entry_lists: DataFrame, key_mask: int) -> DataFrame:
    """Return ``(list, key, stretch)`` for each key that occurs more than once in the sorted ``entries``.

    ``stretch`` is a slice containing all of the key's entries, possibly followed by those of other keys.
    This step visits every entry, so it avoids higher-order functions, which Spark interprets rather than compiles.
    """

    def has_same_key(offset: int) -> Column:
        return (
            F.get("entries", F.col("at") + offset)
            .bitwiseAND(key_mask)
            .eqNullSafe(F.col("key"))
        )

    exploded = entry_lists.select("*", F.posexplode("entries").alias("at", "entry"))
    run_starts = exploded.withColumn("key", F.col("entry").bitwiseAND(key_mask)).filter(
        has_same_key(1) & ~has_same_key(-1)
    )
    slice_length = F.coalesce(
        *(F.when(~has_same_key(size), size) for size in _SLICE_SIZES), F.size("entries")
    )
    sliced = with_column_no_pushdown(
        run_starts, "stretch", F.slice("entries", F.col("at") + 1, slice_length)
    )
    return sliced.select("list", "key", "stretch")
