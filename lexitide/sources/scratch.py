"""Intermediate results, persisted in the cluster's shared checkpoint folder.

A result that is read more than once, or that ends an iteration, is stored there. This protects it
against executor loss and truncates its lineage. There are two ways to store one:

* :func:`materialize` writes Parquet. This suits results as large as the input, because later passes
  benefit from column pruning. Each application writes to its own subfolder, which is deleted on
  exit. :func:`materialize_result` deletes a step's intermediate tables as soon as the step finishes.
* :func:`checkpoint` uses Spark's reliable checkpointing. It has half the startup cost, which suits
  aggregates and iteration state. Spark deletes it once it is no longer referenced if
  ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled.

A checkpoint retains Spark's size estimate, and a join multiplies estimates. An iteration that
joins its state to something derived from that state must therefore use :func:`materialize`, or the
estimate is squared in every pass until query planning stalls.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lexitide.session import using_settings
from lexitide.sources.files import Folder

FrameWithMetrics = tuple[DataFrame, dict[str, Any]]

# Upstream shuffle files are no longer needed once a result is stored, and some are as large as the corpus.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_app_scratch_folders: dict[str, str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(Folder(spark, tempfile.gettempdir()).make_temporary("lexitide"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return an unused temporary path scoped to the current step, if any, or else to the application."""
    if step_dir := _step_folder.get():
        return posixpath.join(step_dir, uuid.uuid4().hex)
    shared_dir = shared_folder(spark)
    if shared_dir not in _app_scratch_folders:
        _app_scratch_folders[shared_dir] = Folder(spark, shared_dir).make_temporary(
            "lexitide"
        )
    return posixpath.join(_app_scratch_folders[shared_dir], uuid.uuid4().hex)


def output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the job's output folder, defaulting to a scratch folder."""
    return Folder(spark, output or scratch_path(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, step: Callable[..., DataFrame], *arguments: Any
) -> DataFrame:
    """Materialize the result of ``step(*arguments)`` and delete the step's intermediate tables."""
    path = scratch_path(spark)
    workspace = Folder(spark, shared_folder(spark))
    with workspace.staging("lexitide") as staging:
        token = _step_folder.set(workspace.path(staging))
        try:
            result_df = step(*arguments)
            with using_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
                result_df.write.parquet(path)
        finally:
            _step_folder.reset(token)
    return spark.read.schema(result_df.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows and return the checkpointed DataFrame."""
    shared_dir = shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> FrameWithMetrics:
    """Like :func:`materialize`, but also evaluate the named aggregates in the same pass."""
    return _store_and_measure(materialize, rows, aggregates)


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> FrameWithMetrics:
    """Like :func:`checkpoint`, but also evaluate the named aggregates in the same pass."""
    return _store_and_measure(checkpoint, rows, aggregates)


def _store_and_measure(
    store: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: Mapping[str, Column],
) -> FrameWithMetrics:
    observation = Observation()
    stored_df = store(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return stored_df, observation.get
