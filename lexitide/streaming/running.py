"""Checkpointed streaming sinks and helpers for running streams to completion."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lexitide.session import using_settings
from lexitide.sources.files import Folder
from lexitide.sources.store import TableStore

_ROCKSDB_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra read for every write.
    "rocksdb.trackTotalNumberOfRows": "false",
}


def run_to_completion(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the streams concurrently over all available input. If one fails, all are stopped."""
    queries = []
    try:
        with using_settings(spark, _get_state_store_settings(spark)):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def create_append_writer(df: DataFrame, folder: Folder, name: str) -> DataStreamWriter:
    """Create a writer that appends each row exactly once to the Parquet table ``name``."""
    return (
        _create_checkpointed_writer(df, folder, name)
        .format("parquet")
        .option("path", folder.path(name))
    )


def read_appended(
    spark: SparkSession, folder: Folder, name: str, schema: StructType | str
) -> DataFrame:
    """Read the committed rows of a table written by :func:`create_append_writer`."""
    return spark.read.schema(schema).parquet(folder.path(name))


def create_foreach_batch_writer(
    df: DataFrame,
    folder: Folder,
    name: str,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on every micro-batch.

    A batch is replayed if the job stopped before it was recorded in the commit log.
    """
    return (
        _create_checkpointed_writer(df, folder, name)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )


def run_snapshot_stream(agg_df: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Run an aggregation to completion, overwriting the table ``name`` after each batch, and return the table."""
    store = TableStore(agg_df.sparkSession, folder.path(name))

    def write_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        store.stage(name, batch_df)
        store.commit()

    run_to_completion(
        agg_df.sparkSession,
        create_foreach_batch_writer(agg_df, folder, name, "complete", write_snapshot),
    )
    return store.read(name, agg_df.schema)


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's state store settings, defaulting to off-heap RocksDB because state grows with the feed."""
    defaults = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def _create_checkpointed_writer(
    df: DataFrame, folder: Folder, name: str
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", folder.path(f"checkpoints/{name}")
    )
