"""Project the fixed-leg payments of open trades from their payment schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import with_columns_no_pushdown
from tradeloom.functions.text import as_amount, as_date, trim_to_null
from tradeloom.functions.xml_readers import first, struct_of
from tradeloom.operators.shredding import notional_steps_reader, extract_open_legs
from tradeloom.vocabulary import CALCULATION, DEFAULT_VOCABULARY, Vocabulary

_LEG_TERM_FIELDS = ("currency", "notional", "fixed_rate", "start_date", "end_date")


def extract_fixed_legs(
    raw: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract the legs of open trades whose fixed payments can be calculated.

    A leg needs a payer, all terms, a start date before its end date, and a payment interval of 1 to
    99 months or years. Adds that interval in ``months``, the ``day_count`` convention and the valid
    notional ``steps`` sorted by date.
    """
    leg_path = vocabulary.here
    frequency_reader = struct_of(
        count=first(leg_path / "periodMultiplier"), unit=first(leg_path / "period")
    )
    legs = extract_open_legs(
        raw,
        _LEG_TERM_FIELDS,
        vocabulary,
        frequency=first(leg_path / "paymentDates/paymentFrequency", frequency_reader),
        day_count=first(leg_path / CALCULATION / "dayCountFraction"),
        step_texts=notional_steps_reader(vocabulary),
    )
    multiplier = F.regexp_extract(
        trim_to_null(F.col("frequency.count")), r"\A0*([1-9]\d?)\z", 1
    )
    unit = trim_to_null(F.col("frequency.unit"))
    months = multiplier.try_cast("int") * F.when(unit == "M", 1).when(unit == "Y", 12)

    def parse_step(step: Column, index: Column) -> Column:
        day = as_date(trim_to_null(step["day"]))
        value = as_amount(trim_to_null(step["value"]))
        is_valid = day.isNotNull() & value.isNotNull()
        return F.when(is_valid, F.struct(day.alias("day"), index, value.alias("value")))

    steps = F.sort_array(F.array_compact(F.transform("step_texts", parse_step)))
    return (
        with_columns_no_pushdown(legs, months=months, steps=steps)
        .dropna(subset=["payer", "months", *_LEG_TERM_FIELDS])
        .where("start_date < end_date")
        .withColumn("day_count", trim_to_null(F.col("day_count")))
        .drop("frequency", "step_texts")
    )


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def generate_leg_payments(legs: DataFrame) -> DataFrame:
    """Generate one row per leg payment, with its ``period_start``, ``pay_date`` and ``amount``.

    Payments fall at whole intervals from the start date, clamped to month end, with the final one
    on the end date. The day count convention is Actual/365 for ``D365``, 30E/360 for ``M30`` and
    Actual/360 otherwise. Amounts are exact until rounded to cents, with ties away from zero.
    """
    intervals = F.floor(
        (_month_number("end_date") - _month_number("start_date")) / F.col("months")
    )
    periods = legs.withColumn(
        "period_no", F.explode(F.sequence(F.lit(0), intervals.cast("int")))
    )
    period_start, period_end = (
        F.add_months("start_date", (F.col("period_no") + offset) * F.col("months"))
        for offset in (0, 1)
    )
    schedule = periods.withColumns(
        {"period_start": period_start, "pay_date": F.least(period_end, "end_date")}
    )

    def to_30e_360_days(date_col: str) -> Column:
        return _month_number(date_col) * 30 + F.least(F.dayofmonth(date_col), F.lit(30))

    day_count = F.col("day_count")
    days = F.when(
        day_count == "M30",
        to_30e_360_days("pay_date") - to_30e_360_days("period_start"),
    )
    days = days.otherwise(F.datediff("pay_date", "period_start")).cast("decimal(5,0)")
    days_in_year = F.when(day_count == "D365", 365).otherwise(360).cast("decimal(3,0)")
    effective_steps = F.filter(
        "steps", lambda step: step["day"] <= F.col("period_start")
    )
    notional = F.coalesce(
        F.try_element_at(effective_steps, F.lit(-1))["value"], "notional"
    )
    amount = F.round(notional * F.col("fixed_rate") * days / days_in_year, 2).alias(
        "amount"
    )
    return schedule.where("period_start < end_date").select(
        "trade_id",
        "leg_position",
        "payer",
        "currency",
        "period_start",
        "pay_date",
        amount,
    )


def build_payment_ladder(payments: DataFrame) -> DataFrame:
    """Aggregate payment count and total amount by payer, currency and month."""
    month = F.trunc("pay_date", "month").alias("pay_month")
    return payments.groupBy("payer", "currency", month).agg(
        F.count("*").alias("payment_count"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
    )
