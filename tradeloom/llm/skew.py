"""Salted join for attaching per-group aggregates to a table with skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With N buckets, a salted key holds at most about 1/N of the rows, and at most N keys are hot.
_MAX_SALT_BUCKETS = 4096
_MIN_ROWS_PER_SALT = 256


def salted_join(
    df: DataFrame,
    group_stats: DataFrame,
    join_key: str,
    count_col: str,
    total_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``group_stats``, which has one row per ``join_key``, to ``df``, salting hot keys.

    ``df`` must be a file-backed table of ``total_rows`` rows, and ``count_col`` holds each group's
    row count. Rows with a hot key are spread over several salts, and the group's row is replicated
    for each salt. Only the hot keys' hashes are broadcast, and their number is bounded regardless
    of table size.
    """
    rows_per_salt = max(total_rows // _MAX_SALT_BUCKETS + 1, _MIN_ROWS_PER_SALT)
    hot_keys = group_stats.where(F.col(count_col) > rows_per_salt).groupBy(
        F.xxhash64(join_key).alias("hot_key")
    )
    hot_keys = F.broadcast(
        hot_keys.agg(F.ceil(F.max(count_col) / rows_per_salt).alias("salts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            hot_keys, F.xxhash64(join_key) == F.col("hot_key"), "left"
        ).fillna({"salts": 1})
        return with_salt_counts.select(*side.columns, salt.alias("salt"))

    # Hashing in the file row index keeps the salt deterministic and also spreads duplicate rows.
    indexed_df = df.withColumn("place_in_file", F.col("_metadata.row_index"))
    salted_df = add_salt(indexed_df, F.pmod(F.xxhash64(*indexed_df.columns), "salts"))
    replicated_stats = add_salt(
        group_stats, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return salted_df.join(replicated_stats, [join_key, "salt"], how).drop(
        "salt", "place_in_file"
    )
