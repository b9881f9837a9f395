"""Open trade counts and notional per portfolio, updated incrementally as reports are superseded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.reports import (
    STATUS_FIELDS,
    VERSION_KEY,
    current,
    decimal_sum,
    is_open,
    reports,
)
from tradeloom.sources.tables import DEFAULT_BUCKETS, KeyedTable
from tradeloom.sources.workspace import materialize
from tradeloom.streaming.job import StreamJob
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

TOTAL_KEY = ("party1", "currency")
TRADE_FIELDS = (*VERSION_KEY, *STATUS_FIELDS, *TOTAL_KEY, "notional")
TOTAL_SCHEMA = (
    "party1 string, currency string, open_trades bigint, open_notional decimal(38,2)"
)


def _compute_deltas(trades_df: DataFrame, sign: int) -> DataFrame:
    return trades_df.where(is_open()).select(
        *TOTAL_KEY,
        F.lit(sign).cast("long").alias("open_trades"),
        (F.zeroifnull("notional") * sign).alias("open_notional"),
    )


def _aggregate_totals(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy(*TOTAL_KEY).agg(
        F.sum("open_trades").alias("open_trades"),
        decimal_sum(F.col("open_notional")).alias("open_notional"),
    )


class OpenNotional(StreamJob):
    """Maintains open trades and notional by portfolio and currency, regardless of arrival order.

    Each trade's current report is stored. A batch retracts its trades' previous contributions and
    adds their new ones, so the totals never need a full recompute.
    """

    name = "open_notional"

    def __init__(
        self,
        raw: DataFrame,
        table: str,
        progress: str,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(
            reports(raw, TRADE_FIELDS, vocabulary).drop("arrived_at"), progress
        )
        self.table = KeyedTable(self.spark, table, TOTAL_SCHEMA, TOTAL_KEY)
        self._trades = KeyedTable(
            self.spark,
            f"{table}_trades",
            self.source.schema.toDDL(),
            ["trade_id"],
            buckets=buckets,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        latest_df = materialize(current(batch_df))
        contributions_df = _compute_deltas(latest_df, 1)
        if not self._trades.is_new():
            existing_df = materialize(self._trades.read(like=latest_df))
            latest_df = materialize(current(existing_df.unionByName(latest_df)))
            deltas_df = _compute_deltas(latest_df, 1).unionByName(
                _compute_deltas(existing_df, -1)
            )
            contributions_df = deltas_df.unionByName(self.table.read(like=deltas_df))
        # Write totals first: until the trades are committed, a retry computes the same deltas.
        self.table.upsert(
            _aggregate_totals(contributions_df),
            batch_id,
            delete_if=F.col("open_trades") == 0,
        )
        self._trades.upsert(latest_df, batch_id)
