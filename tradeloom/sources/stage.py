"""A staging directory for exchanging named files with external systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tradeloom.sources.file_streams import file_stream
from tradeloom.sources.folders import Folder

SAFE_FILE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark treats files with this suffix as in-progress copies.
_COPYING_SUFFIX = "._COPYING_"
_FILE_LISTING_TYPE = pa.struct(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


class Stage:
    """Exposes files as rows of ``file_name``, ``size_bytes``, ``modified_at`` and ``content``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path).create()
        self._arrow_uri = self.folder.uri.replace("s3a://", "s3://", 1)

    def put(self, files: DataFrame) -> None:
        """Write each row's ``content`` to its ``file_name``, overwriting any existing file.

        Spark's writers generate their own file names, so the executors write through Arrow. A file
        becomes visible only once fully written, and task retries are idempotent. An unsafe file
        name fails the job.
        """
        uri = self._arrow_uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = fs.FileSystem.from_uri(uri)
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            for batch in batches:
                for name, content in zip(batch["file_name"], batch["content"]):
                    with file_system.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content.as_py())
                    file_system.move(temp_path, f"{root}/{name.as_py()}")
                yield batch.select(["file_name"])

        name = F.col("file_name")
        unsafe_name_error = F.raise_error(F.format_string("unsafe file name: %s", name))
        safe_name = F.when(name.rlike(SAFE_FILE_NAME_PATTERN), name).otherwise(
            unsafe_name_error
        )
        validated_df = files.select(
            safe_name.alias("file_name"), F.col("content").cast("binary")
        )
        validated_df.mapInArrow(write_files, "file_name string").write.save(
            format="noop", mode="append"
        )

    def read(self) -> DataFrame:
        """Read all staged files. Content is loaded only if that column is selected."""
        files = _select_file_columns(
            self.spark.read.format("binaryFile").load(self.folder.path)
        )
        return files.unionByName(self.skipped_files())

    def stream(self, **options: str) -> DataFrame:
        """Stream each file once as it arrives, excluding those listed by ``skipped_files``."""
        reader = file_stream(self.spark, _BINARY_FILE_SCHEMA, **options)
        return _select_file_columns(reader.load(self.folder.path, "binaryFile"))

    def skipped_files(self) -> DataFrame:
        """Return the files that Spark's scans skip: empty files and ``._COPYING_`` files."""
        uri = self._arrow_uri
        listing_type = _FILE_LISTING_TYPE

        def list_skipped(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = fs.FileSystem.from_uri(uri)
            skipped = (
                (entry.base_name, entry.size, entry.mtime)
                for entry in file_system.get_file_info(fs.FileSelector(root))
                if entry.is_file and not entry.base_name.startswith(("_", "."))
                if entry.size == 0 or entry.base_name.endswith(_COPYING_SUFFIX)
            )
            yield pa.RecordBatch.from_struct_array(pa.array(skipped, listing_type))

        @F.arrow_udf("binary")
        def read_content(names: pa.Array) -> pa.Array:
            file_system, root = fs.FileSystem.from_uri(uri)
            files = (
                file_system.open_input_file(f"{root}/{name}")
                for name in names.to_pylist()
            )
            return pa.array([file.read() for file in files], pa.binary())

        files = self.spark.range(1, numPartitions=1).mapInArrow(
            list_skipped, from_arrow_type(listing_type)
        )
        return files.withColumn("content", read_content("file_name"))


def _select_file_columns(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "length AS size_bytes",
        "modificationTime AS modified_at",
        "content",
    )
