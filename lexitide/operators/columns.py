"""Row-level transformations shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that later filters don't recompute it.

    The optimizer inlines a column's expression into every filter that it pushes down, but it cannot push
    a filter on a generator's output below the generator. The value is therefore wrapped in a single-row one.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def symmetrize_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Emit each row both unchanged and with ``left`` and ``right`` swapped, in one pass over the input."""
    both_directions = F.stack(F.lit(2), left, right, right, left).alias(left, right)
    return pairs.select(
        both_directions,
        *(column for column in pairs.columns if column not in (left, right))
    )
