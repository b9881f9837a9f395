"""Shared file stream defaults that avoid skipping old files and limit micro-batch size."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark ignores files over a week older than the newest, such as restored archive files.
_MAX_FILE_AGE = "365000d"
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def file_stream(spark: SparkSession, schema: str, **options: str) -> DataStreamReader:
    """Build a stream reader that accepts files of any age and reads a backlog in bounded batches.

    Pass ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` to override the default rate limit.
    """
    defaults = {"maxFileAge": _MAX_FILE_AGE}
    if "maxFilesPerTrigger" not in options:
        num_cores = spark.sparkContext.defaultParallelism
        defaults["maxBytesPerTrigger"] = str(num_cores * _BATCH_BYTES_PER_CORE)
    return spark.readStream.schema(schema).options(**defaults | options)
