"""Readers for lines of text in UTF-8 files or tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.functions.text import text_lines
from lexitide.sources.tables import (
    has_table,
    read_table,
    repartition_if_small,
    stream_table,
    stream_text_files,
    read_text_files,
)


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``(line)`` from the source's ``book_lines`` table if present, else recursively from its text files."""
    if has_table(spark, source, "book_lines"):
        return repartition_if_small(
            read_table(spark, source, "book_lines").select("line")
        )
    return repartition_if_small(read_text_files(spark, source))


def stream_lines(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_lines`."""
    if has_table(spark, source, "book_lines"):
        return stream_table(spark, source, "book_lines", files_per_batch).select("line")
    return stream_text_files(spark, source, files_per_batch)


def read_book_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``(book_id, line_no, line)``, for jobs that need each line's book and position."""
    return repartition_if_small(read_table(spark, source, "book_lines"))


def read_document_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the source's ``documents`` table and split each text into ``(line)`` rows."""
    documents = repartition_if_small(
        read_table(spark, source, "documents").select("text")
    )
    return documents.select(F.explode(text_lines("text")).alias("line"))
