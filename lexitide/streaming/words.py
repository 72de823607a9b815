"""Word listings computed from a stream of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators.pairs import (
    count_pairs,
    skipgram_pairs,
    collect_neighbor_lists,
    rank_neighbors,
    tokenize,
)
from lexitide.sources.books import stream_lines
from lexitide.sources.listings import read_listing, write_listing
from lexitide.sources.scratch import output_folder
from lexitide.sources.store import TableStore
from lexitide.streaming.running import create_foreach_batch_writer, run_to_completion


def stream_top_successors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 10,
    max_distance: int = 1,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintain a listing of each word's ``k`` most frequent successors as new text arrives.

    The streaming state holds counts for all pairs, but each micro-batch emits only the updated ones.
    Counts never decrease, so the new top-k can be computed from the previous top-k and the updated pairs.
    Writes the ``listing`` table in the store at ``<output>/listing`` and returns it as
    ``(word, neighbor, n, rank)``.
    """
    folder = output_folder(spark, output)
    store = TableStore(spark, folder.path("listing"))

    def read_current_listing() -> DataFrame:
        return read_listing(spark, list(store.paths("listing").values()))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        counts_df = (
            batch_df.union(read_current_listing().drop("rank"))
            .groupBy("word", "neighbor")
            .agg(F.max("n").alias("n"))
        )
        write_listing(
            collect_neighbor_lists(rank_neighbors(counts_df, k)),
            store.stage_path("listing"),
        )
        store.commit()

    pairs_df = skipgram_pairs(
        tokenize(stream_lines(spark, source, files_per_batch)), max_distance
    )
    run_to_completion(
        spark,
        create_foreach_batch_writer(
            count_pairs(pairs_df), folder, "listing", "update", upsert_batch
        ),
    )
    return read_current_listing()
