"""Trading activity and open exposure, aggregated by counterparty, market and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.times import utc_date
from tradeloom.operators.ordering import max_row_per_key
from tradeloom.operators.reports import (
    STATUS_FIELDS,
    VERSION_KEY,
    decimal_sum,
    is_open,
    versions,
)
from tradeloom.sources.workspace import materialize

ROLLUP_LEVELS = ("currency", "deal_date", "venue", "product")

NETTING_LEG_FIELDS = ("notional", "currency", "fixed_rate")
ROLLUP_FIELDS = (*ROLLUP_LEVELS, "party1", "notional")
BOOK_FIELDS = (*VERSION_KEY, "created_at", *STATUS_FIELDS, "currency", "notional")


def net_fixed_notional(legs: DataFrame) -> DataFrame:
    """Net the fixed-rate notional that each party pays and receives, by counterparty and currency."""
    fixed_legs = legs.dropna(subset=list(NETTING_LEG_FIELDS)).where(
        F.col("payer") != F.col("receiver")
    )
    sides = F.stack(
        F.lit(2), "payer", "receiver", F.lit(True), "receiver", "payer", F.lit(False)
    )

    def sum_notional_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("notional")).otherwise(0))

    pays = sum_notional_if(F.col("is_payer"))
    receives = sum_notional_if(~F.col("is_payer"))
    amounts = {"pays": pays, "receives": receives, "net_notional": receives - pays}
    return (
        fixed_legs.select(
            "*", sides.alias("party_code", "counterparty_code", "is_payer")
        )
        .groupBy("party_code", "counterparty_code", "currency")
        .agg(
            F.count("*").alias("leg_count"),
            *[
                amount.cast("decimal(38,2)").alias(name)
                for name, amount in amounts.items()
            ],
        )
    )


def activity_rollup(trades: DataFrame) -> DataFrame:
    """Roll up trade count, portfolio count and notional by currency, day, venue and product."""
    grouping_sets = [
        ROLLUP_LEVELS[:depth] for depth in range(1, len(ROLLUP_LEVELS) + 1)
    ]
    detail_level = len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())
    measures = {
        "trade_count": F.count("*"),
        "portfolio_count": F.count_distinct("party1"),
        "total_notional": decimal_sum(F.col("notional")),
    }
    rollup = trades.groupingSets(grouping_sets, *ROLLUP_LEVELS).agg(
        detail_level.alias("detail_level"),
        *[value.alias(name) for name, value in measures.items()],
    )
    return rollup.select("detail_level", *ROLLUP_LEVELS, *measures)


def _compute_daily_book_deltas(report_rows: DataFrame) -> DataFrame:
    """Compute the daily change in each currency's open book. Every day with a version has a row."""
    holding = F.struct("currency", F.zeroifnull("notional").alias("notional"))
    dated_versions = versions(report_rows.select("row_id", *BOOK_FIELDS)).select(
        *VERSION_KEY,
        utc_date(F.col("created_at")).alias("day"),
        F.when(is_open(), holding).alias("holding"),
    )
    # Limit each trade's window to one row per calendar day, however many versions it has.
    latest_per_day = max_row_per_key(
        dated_versions.dropna(subset="day"), ["trade_id", "day"], ["sequence_no"]
    )
    prior_days_window = (
        Window.partitionBy("trade_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_version = F.max(F.struct("sequence_no", "holding")).over(prior_days_window)
    sign = F.when(F.col("before.sequence_no") > F.col("sequence_no"), 0).otherwise(1)
    deltas = F.stack(F.lit(2), sign, "holding", -sign, "before.holding").alias(
        "sign", "moved"
    )
    return (
        latest_per_day.withColumn("before", previous_version)
        .select("day", deltas)
        .groupBy("day", "moved.currency")
        .agg(
            F.sum("sign").alias("trades"),
            F.sum(F.col("sign") * F.col("moved.notional")).alias("notional"),
        )
    )


def compute_daily_open_book(report_rows: DataFrame) -> DataFrame:
    """Compute end-of-day open trades and notional per currency, for each day with a new version.

    To avoid a cross join of trades and days, each version is recorded as a delta, and the book is
    the running total of each currency's deltas.
    """
    deltas = materialize(_compute_daily_book_deltas(report_rows))
    currency_window = Window.partitionBy("currency").orderBy("day")
    max_day = deltas.agg(F.max("day")).scalar()
    intervals = deltas.dropna(subset="currency").select(
        "currency",
        F.col("day").alias("first_day"),
        F.coalesce(F.date_sub(F.lead("day").over(currency_window), 1), max_day).alias(
            "last_day"
        ),
        F.sum("trades").over(currency_window).alias("open_trades"),
        F.sum("notional")
        .over(currency_window)
        .cast("decimal(38,2)")
        .alias("open_notional"),
    )
    book_days = deltas.select(F.col("day").alias("book_day"))
    return (
        intervals.where(F.col("open_trades") > 0)
        .withColumn(
            "day_no",
            F.explode(F.sequence(*map(F.unix_date, ("first_day", "last_day")))),
        )
        .withColumn("book_day", F.date_from_unix_date("day_no"))
        .join(book_days, "book_day", "left_semi")
        .select("book_day", "currency", "open_trades", "open_notional")
    )
