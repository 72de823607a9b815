"""Book ingestion and incrementally maintained word-pair counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.operators.joins import skew_safe_join, with_group_totals
from lexitide.operators.ledger import stage_new_entries
from lexitide.operators.pairs import successor_counts
from lexitide.operators.ranking import with_global_row_number
from lexitide.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    output_folder,
)
from lexitide.sources.store import TableStore
from lexitide.sources.tables import (
    file_modification_time,
    list_files,
    relative_file_path,
    read_table,
    repartition_if_small,
    read_text_files,
)

_PAIRS_SCHEMA = "word STRING, neighbor STRING, n BIGINT, n_books BIGINT"
_BOOKS = "books.parquet"
_LINES = "book_lines.parquet"


def book_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest a folder tree of UTF-8 text files into ``books`` and ``book_lines`` tables, one book per file.

    ``output`` can then be the source of the word jobs. A file ``<number>.txt`` uses that number as its id; if
    several share a number, the first by path keeps it. All other files get the next ids in order of modification
    time. Lines are split on CRLF, LF or CR and otherwise unchanged, except for a file's leading byte-order mark.

    Each table is published atomically and existing tables are skipped, so a rerun completes an interrupted
    run. Returns the written ``(book_id, folder, n_lines, line_no, line)``, with line 0 for an empty book.
    """
    folder = output_folder(spark, output)
    if missing := [name for name in (_LINES, _BOOKS) if not folder.exists(name)]:
        tables = _build_library_tables(spark, source)
        with folder.staging() as staging:
            for name in missing:
                tables[name].write.parquet(folder.path(f"{staging}/{name}"))
            for name in missing:
                folder.publish(f"{staging}/{name}", name)

    books = spark.read.parquet(folder.path(_BOOKS)).select(
        "book_id", "folder", "n_lines"
    )
    empty_books = books.filter("n_lines = 0").selectExpr(
        "*", "0L AS line_no", "string(NULL) AS line"
    )
    return empty_books.unionByName(
        skew_safe_join(
            read_table(spark, folder.location, "book_lines"),
            books,
            ["book_id"],
            stored=True,
        )
    )


def _build_library_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    position_cols = (
        relative_file_path(spark, source),
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = read_text_files(spark, source).select(
        file_modification_time(), *position_cols, "line"
    )
    lines = materialize(lines.toDF("added_at", "path", "block", "row", "line"))
    # A large file is read in several blocks. Derive line numbers from cumulative block sizes to avoid sorting lines.
    block_aggs = F.max("row").alias("last_row"), F.count("*").alias("size")
    blocks = checkpoint(lines.groupBy("path", "added_at", "block").agg(*block_aggs))
    files = blocks.groupBy("path", "added_at").agg(F.sum("size").alias("n_lines"))
    books = _assign_book_ids(
        list_files(spark, source).join(files, "path", "left").fillna({"n_lines": 0})
    )

    last_line_no = F.sum("size").over(Window.partitionBy("path").orderBy("block"))
    offsets = blocks.select(
        "path", "block", (last_line_no - F.col("last_row")).alias("shift")
    )
    lines_with_offsets = skew_safe_join(
        lines,
        offsets.join(books.select("path", "book_id"), "path"),
        ["path", "block"],
        stored=True,
    )
    return {
        _LINES: lines_with_offsets.selectExpr(
            "book_id", "row + shift AS line_no", "line"
        ),
        _BOOKS: books.selectExpr(
            "book_id",
            "substring_index(path, '/', -1) AS title",
            "string(NULL) AS lang",
            "string(NULL) AS shelf",
            "added_at",
            "regexp_replace(path, '/?[^/]+$', '') AS folder",
            "n_lines",
        ),
    }


def _assign_book_ids(files: DataFrame) -> DataFrame:
    parsed_id = F.regexp_extract("path", r"(?:^|/)(-?[0-9]+)\.txt$", 1).try_cast("long")
    files, metrics = checkpoint_with_metrics(
        files.withColumn("book_id", parsed_id), last=F.max("book_id")
    )
    candidates = with_group_totals(files, ["book_id"], first=F.min("path"))
    keeps_parsed_id = F.col("book_id").isNotNull() & (F.col("path") == F.col("first"))
    renumbered = with_global_row_number(
        candidates.filter(~keeps_parsed_id), ["added_at", "path"], "book_id"
    )
    return candidates.filter(keeps_parsed_id).union(
        renumbered.withColumn("book_id", F.col("book_id") + (metrics["last"] or 0))
    )


def successor_counts_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[str] = ("2024-02-01",),
) -> DataFrame:
    """Incrementally merge books into the stored successor counts, without reprocessing earlier batches.

    Runs one batch per cutoff for the books with an earlier ``added_at``, then a final batch for
    the rest. Returns the stored ``(word, neighbor, n, n_books)``.
    """
    store = TableStore(spark, output_folder(spark, output).location)
    lines, books = (read_table(spark, source, name) for name in ("book_lines", "books"))
    for cutoff in sorted(cutoffs):
        book_ids = books.filter(
            F.col("added_at") < F.lit(cutoff).cast("timestamp_ntz")
        ).select("book_id")
        merge_successor_counts(
            store,
            skew_safe_join(lines, book_ids, ["book_id"], "left_semi", stored=True),
        )
    merge_successor_counts(store, lines)
    return read_successor_counts(store)


def merge_successor_counts(store: TableStore, book_lines: DataFrame) -> None:
    """Merge a batch of complete books, given as ``(book_id, line)`` rows, skipping books already processed.

    The batch's counts are appended as one new partition. Existing partitions are neither read nor rewritten.
    """
    new_books = stage_new_entries(
        store, "counted_books", book_lines.select("book_id"), ["book_id"]
    )
    if not new_books:
        return
    lines = repartition_if_small(
        new_books.join_to(
            book_lines.select("book_id", "line"), ["book_id"], "left_semi"
        )
    )
    batch_counts = successor_counts(lines, ["book_id"]).select(
        "word", "neighbor", "n", F.lit(1).alias("n_books")
    )
    store.stage_append("successor_counts", _sum_pair_counts(batch_counts))
    store.commit()


def read_successor_counts(store: TableStore) -> DataFrame:
    """Read the stored ``(word, neighbor, n, n_books)``, aggregated to one row per pair."""
    return _sum_pair_counts(store.read("successor_counts", _PAIRS_SCHEMA))


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word", "neighbor").agg(
        F.sum("n").alias("n"), F.sum("n_books").alias("n_books")
    )
