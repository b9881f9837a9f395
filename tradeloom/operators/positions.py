"""Track ingested topic offsets and detect duplicates, gaps and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.times import sent_time
from tradeloom.operators.envelopes import drop_redeliveries
from tradeloom.operators.joins import broadcast_if_small
from tradeloom.operators.ordering import find_missing_ranges, with_running_max
from tradeloom.sources.schemas import RECORD_POSITION_KEY
from tradeloom.sources.workspace import materialize

PARTITION_KEYS = ("topic", "partition_id")

# Offset sets are stored as one bitmap per block of 32,768 offsets in a topic partition.
BITMAP_KEYS = (*PARTITION_KEYS, "block")
BITMAP_SCHEMA = "topic string, partition_id int, block bigint, bitmap binary"
_BLOCK_BITS = 15
_POSITION_ROW_BYTES = 300
_BITMAP_ROW_BYTES = (1 << _BLOCK_BITS) // 8 + _POSITION_ROW_BYTES


def _block_index() -> Column:
    return F.shiftright("record_offset", _BLOCK_BITS).alias("block")


def _bit_index() -> Column:
    return F.col("record_offset").bitwiseAND((1 << _BLOCK_BITS) - 1)


def get_ingested_offsets(raw: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select topic, partition, offset and ``extra_cols`` from rows with a complete position."""
    position_cols = [f"record_metadata.{name}" for name in RECORD_POSITION_KEY]
    return raw.select(*position_cols, *extra_cols).dropna(
        subset=list(RECORD_POSITION_KEY)
    )


def build_offset_bitmaps(records: DataFrame) -> DataFrame:
    """Encode the records' offsets as one bitmap per topic, partition and block."""
    return records.groupBy(*PARTITION_KEYS, _block_index()).agg(
        F.bitmap_construct_agg(_bit_index()).alias("bitmap")
    )


def union_bitmaps(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of offset bitmaps with a bitwise OR."""
    return (
        left.union(right)
        .groupBy(*BITMAP_KEYS)
        .agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    )


def filter_not_in_bitmaps(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the records whose offsets are not set in ``bitmaps``."""
    byte = F.substring("bitmap", F.shiftright(_bit_index(), 3).cast("int") + 1, 1)
    is_set = (
        F.getbit(
            F.conv(F.hex(byte), 16, 10).cast("int"), (_bit_index() % 8).cast("int")
        )
        == 1
    )
    # Full bitmaps compress extremely well on disk, so estimate their size from the row count.
    lookup = broadcast_if_small(bitmaps, _BITMAP_ROW_BYTES)
    joined = records.select("*", _block_index()).join(lookup, list(BITMAP_KEYS), "left")
    return joined.where(~is_set.eqNullSafe(True)).select(*records.columns)


def deduplicate_by_offset(records: DataFrame) -> DataFrame:
    """Deduplicate by topic, partition and offset. Only the payloads of duplicates are shuffled."""
    duplicate_keys = (
        records.groupBy(*RECORD_POSITION_KEY).count().where("count > 1").drop("count")
    )
    duplicate_keys = broadcast_if_small(
        materialize(duplicate_keys), _POSITION_ROW_BYTES
    )
    unique, duplicates = (
        records.join(duplicate_keys, list(RECORD_POSITION_KEY), how)
        for how in ("anti", "semi")
    )
    return unique.unionByName(drop_redeliveries(duplicates))


def offset_gaps(raw: DataFrame) -> DataFrame:
    """Find missing offset ranges between each partition's minimum and maximum ingested offsets."""
    return find_missing_ranges(
        get_ingested_offsets(raw), PARTITION_KEYS, "record_offset"
    )


def find_late_arrivals(raw: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Find rows sent over ``tolerance_seconds`` before a lower-offset row in the same partition."""
    offsets = get_ingested_offsets(
        raw, "row_id", sent_time(F.col("msg_timestamp")).alias("sent_time")
    )
    # Order rows with the same offset by time so they cannot cause each other to be flagged as late.
    with_high_watermark = with_running_max(
        offsets.dropna(subset="sent_time"),
        PARTITION_KEYS,
        ["record_offset", "sent_time", "row_id"],
        "high_mark",
        F.col("sent_time"),
    )
    lag_seconds = F.unix_seconds("high_mark") - F.unix_seconds("sent_time")
    return with_high_watermark.where(lag_seconds > tolerance_seconds).select(
        "row_id",
        "partition_id",
        "record_offset",
        "sent_time",
        "high_mark",
        lag_seconds.alias("seconds_behind"),
    )
