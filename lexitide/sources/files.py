"""File system operations that Spark's readers and writers don't provide."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location)
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._resolve("").getFileSystem(self._settings)

    def path(self, name: str) -> str:
        return posixpath.join(self.location, name)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def depth(self) -> int:
        """Return the number of segments in the folder's absolute path."""
        return self._files.makeQualified(self._resolve("")).depth()

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def largest_file(self, name: str = "") -> int:
        """Return the size in bytes of the largest file, searching recursively."""
        entries = self._files.listStatus(self._resolve(name))
        return max(
            (
                (
                    entry.getLen()
                    if entry.isFile()
                    else self.largest_file(
                        posixpath.join(name, entry.getPath().getName())
                    )
                )
                for entry in entries
            ),
            default=0,
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries matching a glob pattern."""
        matches = self._files.globStatus(self._resolve(pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return self._spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file; fails if it already exists."""
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staged_name: str, name: str, replace: bool = False) -> None:
        """Atomically rename a staged file or folder to its final name, so that readers never see a partial write."""
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        self._files.mkdirs(self._resolve(name).getParent())
        context.rename(self._resolve(staged_name), self._resolve(name), options)

    @contextmanager
    def staging(self, prefix: str = "_staging") -> Iterator[str]:
        """Yield the name of a new staging subfolder and delete it on exit. Spark's readers skip the default prefix."""
        name = self._make_subfolder(prefix)
        try:
            yield name
        finally:
            self._files.delete(self._resolve(name), True)

    def make_temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        name = self._make_subfolder(prefix)
        self._files.deleteOnExit(self._resolve(name))
        return self.path(name)

    def _make_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._resolve(name))
        return name

    def _resolve(self, name: str):
        return self._hadoop.Path(self.path(name))
