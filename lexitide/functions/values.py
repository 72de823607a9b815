"""Helper expressions for numbers, codes and literals."""

import json
import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, or return null. Unlike a plain cast, this rejects whitespace."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of a small set of literal substrings."""
    return reduce(
        operator.or_,
        (text.contains(substring) for substring in substrings),
        F.lit(False),
    )


def is_one_of(column: str, values: Collection[str]) -> Column:
    """Build an ``isin`` predicate for hundreds of strings in one JVM call. Hex encoding avoids escaping."""
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in sorted(values)
    )
    return F.expr(f"`{column}` IN ({literals})") if values else F.lit(False)


def decimal_product(*factors: Column) -> Column:
    """Multiply counts as ``decimal(38,0)``, since the product of two corpus-sized counts overflows 64 bits."""
    return reduce(operator.mul, (factor.cast("decimal(38,0)") for factor in factors))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
