"""Parquet tables with atomic updates.

New data is always written to a new folder. It becomes visible when a small versioned manifest, which
maps each table partition to its current folder, is renamed into place. A job that stops before then
leaves the previous state untouched, and if two jobs commit concurrently, the second fails. Folders
that the latest manifest doesn't reference are no longer read; :meth:`TableStore.obsolete_paths`
lists them for retention cleanup.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexitide.sources.files import Folder

CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]

DEFAULT_PARTITION = "all"


class TableStore:
    """Named tables under one folder. Changes are staged, and :meth:`commit` publishes them atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._staged: dict[str, dict[str, str]] = {}
        self._manifest = {"version": 0, "tables": {}}
        if commits := self._folder.names("commits/*.json"):
            self._manifest = json.loads(
                self._folder.read_text(f"commits/{commits[-1]}")
            )

    @property
    def version(self) -> int:
        """The number of commits made to the store."""
        return self._manifest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """The latest value of each metadata key passed to :meth:`commit`."""
        return self._manifest.get("notes", {})

    def paths(self, table: str) -> dict[str, str]:
        """Return the current path of each partition of a table."""
        return {
            part: self._folder.path(name)
            for part, name in self._manifest["tables"].get(table, {}).items()
        }

    def read(
        self,
        table: str,
        schema: StructType | str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the committed rows of a table or of selected partitions; empty if it was never written."""
        paths = [
            path
            for part, path in self.paths(table).items()
            if partitions is None or part in partitions
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def stage_path(self, table: str, partition: str = DEFAULT_PARTITION) -> str:
        """Return a new path for the caller to write to. It replaces the partition at the next commit."""
        name = self._new_name()
        self._staged.setdefault(table, {})[partition] = name
        return self._folder.path(name)

    def stage(
        self, table: str, df: DataFrame, partition: str = DEFAULT_PARTITION
    ) -> DataFrame:
        """Stage an overwrite of an unpartitioned table, or of one partition, and return the staged rows."""
        path = self.stage_path(table, partition)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def stage_append(self, table: str, df: DataFrame) -> DataFrame:
        """Stage an append to a table and return the staged rows."""
        return self.stage(table, df, uuid.uuid4().hex)

    def stage_merge(
        self,
        table: str,
        updates_df: DataFrame,
        partition_by: Column,
        key_cols: Sequence[str],
        combine: CombineFn,
    ) -> None:
        """Stage an upsert that rewrites only the affected partitions.

        ``updates_df`` is read repeatedly, so it should be materialized, and its keys must be unique.
        ``partition_by`` must be a date or a bucket number derived from ``key_cols``, so that there are few
        partitions. ``combine(df, by)`` merges an existing and a new row that match on the ``by`` columns.
        """
        partition_col = partition_by.cast("string")
        affected_parts = {
            value for (value,) in updates_df.select(partition_col).distinct().collect()
        }
        df = (
            self.read(table, updates_df.schema, affected_parts)
            .unionByName(updates_df)
            .withColumn("part", partition_col)
        )
        # A single shuffle co-locates equal keys, gives a small partition one file and splits a large one.
        merged_df = combine(
            df.repartitionByRange("part", *key_cols), ["part", *key_cols]
        )
        name = self._new_name()
        merged_df.write.partitionBy("part").parquet(self._folder.path(name))
        self._staged.setdefault(table, {}).update(
            {value: f"{name}/part={value}" for value in affected_parts}
        )

    def discard(self) -> None:
        """Discard all staged changes."""
        self._staged = {}

    def commit(self, **notes: Any) -> None:
        """Publish all staged changes, along with small JSON metadata values such as stream progress."""
        staged, self._staged = self._staged, {}
        tables = dict(self._manifest["tables"])
        for table, parts in staged.items():
            tables[table] = tables.get(table, {}) | parts
        manifest = {
            "version": self.version + 1,
            "tables": tables,
            "notes": self.notes | notes,
        }
        draft_path = f"commits/{uuid.uuid4().hex}.draft"
        self._folder.write_text(draft_path, json.dumps(manifest))
        self._folder.publish(draft_path, f"commits/{manifest['version']:010d}.json")
        self._manifest = manifest

    def obsolete_paths(self) -> list[str]:
        """List superseded or uncommitted data folders. Only reliable while no job is writing."""
        referenced = {
            name
            for parts in self._manifest["tables"].values()
            for name in parts.values()
        }
        # A merge writes several partitions to one folder, and later merges may replace only some of them.
        parents = {"data", *map(posixpath.dirname, referenced)}
        existing = {
            f"{parent}/{name}"
            for parent in parents
            for name in self._folder.names(f"{parent}/[!_]*")
        }
        return [
            self._folder.path(name) for name in sorted(existing - referenced - parents)
        ]

    @staticmethod
    def _new_name() -> str:
        return f"data/{uuid.uuid4().hex}"
