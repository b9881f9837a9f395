"""Tables of string columns stored as XML files: a ``data`` root with one ``row`` child per row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradeloom.functions.text import null_if_empty, strip_invalid_xml_chars
from tradeloom.functions.xml_readers import attribute, read_xml, struct_of
from tradeloom.sources.folders import Folder

ROOT_TAG = "data"
ROW_TAG = "row"

_ATTRIBUTE_PREFIX = "_"
_READ_OPTIONS = {
    "attributePrefix": _ATTRIBUTE_PREFIX,
    "ignoreSurroundingSpaces": "false",
    "mode": "FAILFAST",
}


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


@dataclass(frozen=True)
class XmlFolder:
    """A directory of XML files that store the given columns under uppercase names.

    In element mode, nulls and empty strings are both written as empty elements and read back as
    null. In attribute mode, nulls are omitted, so the two remain distinct. If ``folder_column`` is
    set, the files are partitioned by that column.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str]
    as_attributes: bool = False
    folder_column: str | None = None

    def replace(self, df: DataFrame, max_records_per_file: int = 1_000_000) -> None:
        """Overwrite the directory with ``df`` as uncompressed UTF-8 XML files.

        Invalid XML characters are stripped. Each file is a well-formed document. A failed write
        leaves the directory unchanged.
        """
        values = [
            strip_invalid_xml_chars(F.col(name).cast("string")) for name in self.columns
        ]
        if not self.as_attributes:
            values = [F.coalesce(value, F.lit("")) for value in values]
        output_df = df.select(*values, *self._folders).toDF(
            *self._fields, *self._folders
        )
        writer = output_df.write.partitionBy(*self._folders).format("xml")
        with Folder(self.spark, self.path).replacement() as staging_path:
            writer.options(
                rootTag=ROOT_TAG,
                rowTag=ROW_TAG,
                attributePrefix=_ATTRIBUTE_PREFIX,
                compression="none",
                maxRecordsPerFile=max_records_per_file,
            ).save(staging_path)
            # Spark's first task always creates a file, and leaves it empty if it has no rows.
            Folder(self.spark, staging_path).fill_empty_files(
                "part-00000-*", f"<{ROOT_TAG}/>".encode()
            )

    def read(self, path_column: str | None = None) -> DataFrame:
        """Query the files in place as string columns, optionally adding each row's source path."""
        path_columns = (
            [F.col("_metadata.file_path").alias(path_column)] if path_column else []
        )
        if not self.as_attributes:
            df = self._scan("xml", self._fields, rowTag=ROW_TAG, **_READ_OPTIONS)
            values = [
                null_if_empty(F.col(name.upper())).alias(name) for name in self.columns
            ]
            return df.select(*values, *self._folders, *path_columns)
        # Newlines in attributes are escaped, so each row occupies exactly one line.
        lines_df = self._scan("text", ["line"]).where(
            F.ltrim("line").startswith(f"<{ROW_TAG}")
        )
        # Spark's built-in XML parser rejects attributes larger than 512 KB.
        row_reader = struct_of(
            **{name: attribute(name.upper()) for name in self.columns}
        )
        df = lines_df.select(
            read_xml(row_reader)("line").alias("_row"), *self._folders, *path_columns
        )
        return df.select("_row.*", *df.columns[1:])

    def files(self) -> DataFrame:
        """List the ``path``, ``size_bytes`` and ``modified_at`` of each file."""
        df = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        return df.selectExpr(
            "path", "length AS size_bytes", "modificationTime AS modified_at"
        )

    def _scan(self, file_format: str, fields: list[str], **options: str) -> DataFrame:
        schema = _build_string_schema([*fields, *self._folders])
        return self.spark.read.load(self.path, file_format, schema, **options)

    @property
    def _fields(self) -> list[str]:
        prefix = _ATTRIBUTE_PREFIX if self.as_attributes else ""
        return [prefix + name.upper() for name in self.columns]

    @property
    def _folders(self) -> list[str]:
        return [self.folder_column] if self.folder_column else []
