"""File system operations for committing tables, on any file system that Spark supports."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

BACKUP_FOLDER = "_replaced"

# Matches the name prefixes of Spark's data files and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d{5}|\w+=")


class Folder:
    """A directory on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._root)
        return self

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._file_system.exists(self._path_class(self / name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark's readers skip."""
        if not self._file_system.exists(self._root):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def replaceable(self) -> str:
        """Check that all visible entries are Spark output, safe to overwrite; return the path."""
        if unexpected := [
            name for name in self.names() if not _SPARK_OUTPUT_PATTERN.match(name)
        ]:
            raise FileExistsError(
                f"will not replace {self.path}, which holds {unexpected[0]}"
            )
        return self.path

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique name for a hidden temporary entry, and delete any leftovers on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.discard(name)

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a temporary output path that replaces this directory only if the block succeeds.

        The previous output is not deleted: it moves to the hidden sibling directory ``_replaced``,
        where it can be restored or expired.
        """
        self.replaceable()
        full_path = self._file_system.makeQualified(self._root)
        parent = Folder(self.spark, full_path.getParent().toString())
        name = full_path.getName()
        with parent.draft() as temp_name:
            yield parent / temp_name
            if parent.holds(name):
                Folder(self.spark, parent / BACKUP_FOLDER).adopt(
                    self.path, f"{name}-{time.time_ns()}"
                )
            parent.adopt(parent / temp_name, name)

    def adopt(self, source: str, name: str) -> None:
        """Move the fully written ``source`` into this directory as ``name``, in a single rename."""
        self.create()
        if not self._file_system.rename(
            self._path_class(source), self._path_class(self / name)
        ):
            raise OSError(f"could not move {source} to {self / name}")

    def fill_empty_files(self, pattern: str, content: bytes) -> None:
        """Write ``content`` to every zero-byte file that matches the glob ``pattern``."""
        for entry in (
            self._file_system.globStatus(self._path_class(self / pattern)) or ()
        ):
            if entry.getLen() == 0:
                with closing(self._file_system.create(entry.getPath())) as stream:
                    stream.write(content)

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file that becomes visible only once fully written."""
        with self.draft() as temp_name:
            with closing(
                self._file_system.create(self._path_class(self / temp_name))
            ) as stream:
                stream.write(text.encode())
            self.adopt(self / temp_name, name)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._file_system.open(self._path_class(self / name))) as stream:
            return stream.readAllBytes().decode()

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Use only on output that the caller wrote during this run."""
        self._file_system.delete(self._path_class(self / name), True)
