import calendar
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

from tests.brute_force import data
from tests.brute_force.data import CALC, LEG, LEG_FIELDS, SCHEDULE, find, first, trimmed
from tests.samples import leg, make_raw_df, report
from tests.support import assert_rows, assert_schema
from tradeloom.operators import payments
from tradeloom.plans.trades import fixed_payment_ladder


def add_months(start_date, months):
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(start_date.day, calendar.monthrange(year, month + 1)[1])
    )


def expected_payments(root, leg_node):
    terms = data.extract_fields(leg_node, LEG_FIELDS)
    start, end, notional, currency, rate, _ = terms.values()
    payer = data.party_code(root, first(leg_node, "payerPartyReference"))
    frequency = first(leg_node, "paymentDates/paymentFrequency")
    multiplier, unit = (
        frequency and trimmed(first(frequency, tag))
        for tag in ("periodMultiplier", "period")
    )
    if None in (
        payer,
        start,
        end,
        notional,
        currency,
        rate,
        multiplier,
    ) or unit not in ("M", "Y"):
        return
    if not re.fullmatch("[0-9]+", multiplier) or not 1 <= int(multiplier) <= 99:
        return
    steps = [
        (
            data.day(trimmed(first(step, "stepDate"))),
            data.amount(trimmed(first(step, "stepValue"))),
        )
        for step in find(leg_node, f"{SCHEDULE}/step")
    ]
    steps = {date.min: notional} | dict(step for step in steps if None not in step)
    day_count, period_start, months = (
        trimmed(first(leg_node, f"{CALC}/dayCountFraction")),
        start,
        0,
    )
    while period_start < end:
        months += int(multiplier) * (12 if unit == "Y" else 1)
        period_end = min(add_months(start, months), end)
        days = (period_end - period_start).days
        if day_count == "M30":
            days = 360 * (period_end.year - period_start.year) + 30 * (
                period_end.month - period_start.month
            )
            days += min(period_end.day, 30) - min(period_start.day, 30)
        annual_interest = Fraction(
            steps[max(day for day in steps if day <= period_start)]
        ) * Fraction(rate)
        cents = 100 * annual_interest * days / (365 if day_count == "D365" else 360)
        rounded_cents = int(cents + Fraction(1 if cents > 0 else -1, 2))
        yield payer, currency, period_end.replace(day=1), Decimal(rounded_cents) / 100
        period_start = period_end


def test_payment_ladder_matches_exact_arithmetic(spark, dataset):
    tables = dataset("sf0.01")
    roots = [trade.root for trade in tables.open_trades]
    payment_rows = [
        row
        for root in roots
        for leg_node in find(root, LEG)
        for row in expected_payments(root, leg_node)
    ]
    monthly_payments = data.group(payment_rows, lambda row: row[:3])
    ladder_df = fixed_payment_ladder(spark, tables.folder)
    assert_schema(
        ladder_df,
        """payer string, currency string, pay_month date, payment_count bigint,
        total_amount decimal(38,2)""",
    )
    assert monthly_payments
    assert_rows(
        ladder_df,
        [
            (*key, len(rows), sum(row[3] for row in rows))
            for key, rows in monthly_payments.items()
        ],
    )


def test_month_end_dates_notional_steps_and_half_up_rounding(spark):
    terms = {
        "start": "2024-01-31",
        "end": "2024-04-15",
        "notional": "3600",
        "rate": "0.1",
    }
    steps = [
        ("2024-03-31", "1"),
        ("2024-03-31", "-1.20"),
        ("2024-02-30", "5"),
        ("2024-04-01", "9"),
    ]
    legs = leg(**terms, steps=steps, frequency=(" 1", "M"), day_count="M30")
    legs += leg(**terms, frequency=("99", "Y"), day_count="D365")
    legs += "".join(
        leg(**terms, frequency=invalid)
        for invalid in (None, ("0", "M"), ("100", "M"), ("1", "W"))
    )
    payments_df = payments.generate_leg_payments(
        payments.extract_fixed_legs(make_raw_df(spark, report(legs=legs)))
    )
    assert_rows(
        payments_df.select("leg_position", "pay_date", "amount"),
        [
            (1, date(2024, 2, 29), Decimal("29.00")),
            (1, date(2024, 3, 31), Decimal("31.00")),
            (1, date(2024, 4, 15), Decimal("-0.01")),
            (2, date(2024, 4, 15), Decimal("73.97")),
        ],
    )
