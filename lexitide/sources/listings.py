"""Word listings: text files with one word and its neighbours per line, sorted by word.

Each line has the format ``(word,[(neighbor,n), (neighbor,n)])``, most frequent neighbour first. Words
contain no whitespace or ASCII punctuation, so no quoting is needed. A line may exceed Spark's
maximum row size, in which case it is written and read in fragments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.sources.files import Folder
from lexitide.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_ITEMS_PER_ROW = 1_000_000
MAX_BYTES_PER_ROW = 128 << 20
_ITEM_SEPARATOR = "), ("


def write_listing(
    neighbors_df: DataFrame, path: str, folders_by: Sequence[str] = ()
) -> None:
    """Write ``(word, offset, neighbors)`` to a new folder; fails if the folder exists.

    ``folders_by`` partitions the output by those columns, with one sorted listing per subfolder.
    """
    items = F.transform(
        "neighbors", lambda item: F.concat_ws(",", item.neighbor, item.n)
    )
    # Range partitioning samples its input, so checkpoint first to avoid computing the lists twice.
    formatted_df = neighbors_df.withColumn(
        "text", F.array_join(items, _ITEM_SEPARATOR)
    ).drop("neighbors")
    fragments_df, max_values = checkpoint_with_metrics(
        formatted_df, offset=F.max("offset")
    )
    fragments_df = fragments_df.repartitionByRange(*folders_by, "word")
    if (max_values["offset"] or 0) < MAX_ITEMS_PER_ROW:
        output_df = _format_whole_lines(fragments_df, folders_by)
        line_sep = "\n"
    else:
        output_df = _format_line_fragments(fragments_df, folders_by)
        line_sep = ")"
    output_df.write.mode("errorifexists").partitionBy(*folders_by).text(
        path, lineSep=line_sep
    )


def read_listing(
    spark: SparkSession, path: str | list[str], k: int | None = None
) -> DataFrame:
    """Read a listing as ``(word, neighbor, n, rank)``, optionally limited to each word's first ``k`` items."""
    paths = [path] if isinstance(path, str) else path
    fits_in_row = all(
        Folder(spark, folder).largest_file() <= MAX_BYTES_PER_ROW for folder in paths
    )
    items_df = (
        _read_by_line(spark, paths, k)
        if fits_in_row
        else _read_by_item(spark, paths, k)
    )
    return items_df.select(
        "word",
        F.substr(F.substring_index("item", ",", 1), F.lit(2)).alias("neighbor"),
        F.substring_index(F.substring_index("item", ")", 1), ",", -1)
        .cast("long")
        .alias("n"),
        (F.col("index") + 1).cast("int").alias("rank"),
    )


def _format_whole_lines(
    fragments_df: DataFrame, folders_by: Sequence[str]
) -> DataFrame:
    return (
        fragments_df.groupBy(*folders_by, "word")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("offset", "text"))).text,
                _ITEM_SEPARATOR,
            ).alias("text")
        )
        .sortWithinPartitions(*folders_by, "word")
        .select(
            *folders_by,
            F.concat(F.lit("("), "word", F.lit(",[("), "text", F.lit(")])")).alias(
                "line"
            ),
        )
    )


def _format_line_fragments(
    fragments_df: DataFrame, folders_by: Sequence[str]
) -> DataFrame:
    """Format fragments for writing with ``)`` as the row separator, since Spark requires a non-empty one.

    The newline is therefore prepended to each word, except the first word of a file.
    """
    is_last = (
        F.lead("offset")
        .over(Window.partitionBy(*folders_by, "word").orderBy("offset"))
        .isNull()
    )
    tagged_df = checkpoint(fragments_df.withColumn("is_last", is_last)).withColumn(
        "task", F.spark_partition_id()
    )
    # One row per output file.
    first_words_df = tagged_df.groupBy("task", *folders_by).agg(
        F.min("word").alias("first")
    )
    prefix_sql = "if(offset > 0, ', (', if(word = first, '(', '\\n(') || word || ',[(')"
    return (
        tagged_df.join(F.broadcast(first_words_df), ["task", *folders_by])
        .sortWithinPartitions(*folders_by, "word", "offset")
        .select(
            *folders_by,
            F.expr(f"{prefix_sql} || text || if(is_last, ')]', '') AS piece"),
        )
    )


def _read_by_line(spark: SparkSession, paths: list[str], k: int | None) -> DataFrame:
    body = F.substring_index(F.substring_index("value", "[", -1), "]", 1)
    if k is not None:
        body = F.substring_index(body, " ", k)
    return (
        spark.read.text(paths)
        .select(
            F.substr(F.substring_index("value", ",", 1), F.lit(2)).alias("word"),
            body.alias("body"),
        )
        .select("word", F.posexplode(F.split("body", " ")).alias("index", "item"))
    )


def _read_by_item(spark: SparkSession, paths: list[str], k: int | None) -> DataFrame:
    """Read one row per item, forward-filling its word from the same file block or else from an earlier one."""
    items_df = (
        spark.read.text(paths, lineSep=" ")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "value",
        )
        .select(
            "file",
            "block",
            F.explode(F.array_remove(F.split("value", "\n"), "")).alias("item"),
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    block_window = Window.partitionBy("file", "block").orderBy("row")
    word = F.substr(F.substring_index("item", ",", 1), F.lit(2)).alias("word")
    head = F.last(
        F.when(F.col("item").contains("["), F.struct("place", word)), ignorenulls=True
    ).over(block_window)
    items_df = checkpoint(
        items_df.withColumn("place", F.row_number().over(block_window)).withColumn(
            "head", head
        )
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = items_df.groupBy("file", "block").agg(
        F.count("*").alias("size"), F.max("head").alias("head")
    )
    blocks_df = blocks_df.withColumn(
        "before", F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
    )
    head_in_file = F.expr(
        "if(head IS NULL, NULL, (before + head.place AS place, head.word AS word))"
    )
    fill_df = blocks_df.select(
        "file",
        "block",
        "before",
        F.max(head_in_file).over(preceding_window).alias("carried"),
    )
    indexed_df = items_df.join(fill_df, ["file", "block"]).selectExpr(
        "coalesce(head.word, carried.word) AS word",
        "place - coalesce(head.place, carried.place - before) AS index",
        "substring_index(item, '[', -1) AS item",
    )
    return indexed_df if k is None else indexed_df.filter(F.col("index") < k)
