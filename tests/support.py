"""Test data builders and pure-Python reference implementations of the jobs."""

import os
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_FIELD_POSITIONS = {
    "id": 0,
    "code1": 5,
    "name1": 6,
    "country1": 7,
    "code2": 15,
    "name2": 16,
    "country2": 17,
    "code": 26,
    "root": 28,
    "mentions": 31,
    "place": 50,
    "country": 51,
    "latitude": 53,
    "longitude": 54,
    "link": 57,
}
_TIMESTAMP_TYPE = pa.timestamp("us")
_TABLE_SCHEMAS = {
    "book_lines": {"book_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()},
    "books": {"book_id": pa.int64(), "lang": pa.string(), "added_at": _TIMESTAMP_TYPE},
    "book_files": {
        "book_id": pa.int64(),
        "folder": pa.string(),
        "content": pa.string(),
    },
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "news_lines": {
        "file_name": pa.string(),
        "delivered_at": _TIMESTAMP_TYPE,
        "line": pa.string(),
    },
    "watchlist": {"entry_no": pa.int64(), "entry": pa.string()},
    "country_codes": {
        "code": pa.string(),
        "scheme": pa.string(),
        "country": pa.string(),
    },
    "event_codes": {
        "event_code": pa.string(),
        "root_code": pa.string(),
        "description": pa.string(),
    },
    "events": {"ts": _TIMESTAMP_TYPE, "user_id": pa.int64(), "value": pa.float64()},
}


def event_line(day: str, **fields: object) -> str:
    """Build a 58-field TSV export line with the given date and fields, leaving the rest empty."""
    values = ["", day, *[""] * 56]
    for name, value in fields.items():
        values[_FIELD_POSITIONS[name]] = str(value)
    return "\t".join(values)


def deliver(
    folder: Path, file_name: str, lines: Iterable[str], at: str = "2024-01-01"
) -> str:
    """Write a text file, set its modification time to ``at`` (UTC) and return its directory."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    mtime = datetime.fromisoformat(at).replace(tzinfo=timezone.utc).timestamp()
    os.utime(folder / file_name, (mtime, mtime))
    return str(folder)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in _TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_library(folder: Path, books: Sequence[Sequence[str | None]]) -> str:
    """Write the source tables with ``book_lines`` populated from ``books``. Book IDs start at 0."""
    records = [
        (book_id, line_no, line)
        for book_id, lines in enumerate(books)
        for line_no, line in enumerate(lines, 1)
    ]
    return write_tables(folder, book_lines=records)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def split_words(line: str | None) -> list[str]:
    return (
        "".join(char for char in line or "" if char not in string.punctuation)
        .lower()
        .split()
    )


def count_cooccurrence(lines: Iterable[str | None]) -> Counter:
    pair_counts = Counter()
    for line in lines:
        word_counts = Counter(split_words(line))
        pair_counts.update(
            {
                (word, neighbor): n - (word == neighbor)
                for word in word_counts
                for neighbor, n in word_counts.items()
            }
        )
    return +pair_counts


def rank_pairs(pair_counts: Counter, k: int | None = None) -> list[tuple]:
    """Return sorted ``(word, neighbor, n, rank)`` rows, optionally limited to the top ``k`` per word."""
    rank_by_word, ranked = Counter(), []
    for (word, neighbor), n in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        rank_by_word[word] += 1
        if k is None or rank_by_word[word] <= k:
            ranked.append((word, neighbor, n, rank_by_word[word]))
    return sorted(ranked)


def connect_duckdb(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for name in _TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame, query: str, source: str | Path) -> None:
    """Assert that ``df`` and the DuckDB query result have the same column names, types and rows.

    Duplicate rows are counted, and doubles are compared to 12 significant digits.
    """

    def count_row_occurrences(table: pa.Table) -> Counter:
        columns = (column.to_pylist() for column in table.columns)
        return Counter(
            tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row)
            for row in zip(*columns)
        )

    actual = df.toArrow()
    expected = pa.table(connect_duckdb(source).sql(query))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts = count_row_occurrences(actual)
    expected_counts = count_row_occurrences(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
