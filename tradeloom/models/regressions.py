"""Per-group least-squares linear regressions, computed in a single aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.reports import TENOR_FIELDS, tenor_in_years
from tradeloom.operators.runs import SCHEDULE_MS, SUCCEEDED, TASK_KEYS, deduplicate_runs

MIN_OBSERVATIONS = 10
# Slopes and rate differences within this tolerance are treated as zero.
EPSILON = 0.000001

CURVE_FIELDS = ("currency", "fixed_rate", *TENOR_FIELDS)


def _fit_linear_regressions(
    df: DataFrame, group_keys: tuple[str, ...], y: Column, x: Column
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` for each group with enough rows and non-constant x."""
    slope = F.try_divide(F.covar_pop(y, x), F.var_pop(x))
    residual_variance = F.greatest(F.var_pop(y) - slope * F.covar_pop(y, x), F.lit(0.0))
    fits = df.groupBy(*group_keys).agg(
        F.count("*").alias("observations"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        slope.alias("slope"),
        F.sqrt(residual_variance).alias("rms_error"),
        (F.min(x) < F.max(x)).alias("varies"),
    )
    return fits.where(
        F.col("varies") & (F.col("observations") >= MIN_OBSERVATIONS)
    ).drop("varies")


def fit_run_duration_model(
    runs: DataFrame, schedule_ms: int = SCHEDULE_MS
) -> DataFrame:
    """Estimate each task's fixed overhead, per-row cost and row capacity per schedule interval."""
    successful_runs = runs.where(F.col("run_state") == SUCCEEDED)
    successful_runs = deduplicate_runs(
        successful_runs, *TASK_KEYS, "input_rows", "duration_ms"
    ).dropna()
    fits = _fit_linear_regressions(
        successful_runs, TASK_KEYS, F.col("duration_ms"), F.col("input_rows")
    )
    base_ms = F.col("intercept")
    ms_per_row = F.col("slope")
    return fits.select(
        *TASK_KEYS,
        F.col("observations").alias("run_count"),
        base_ms.alias("base_ms"),
        ms_per_row.alias("ms_per_row"),
        F.when(ms_per_row > EPSILON, (schedule_ms - base_ms) / ms_per_row).alias(
            "rows_per_minute"
        ),
    )


def build_curve_points(trades: DataFrame) -> DataFrame:
    """Select trades with a currency, a fixed rate and a positive tenor, and add ``log_tenor``."""
    valid_trades = trades.dropna(subset=["currency", "fixed_rate"]).where(
        tenor_in_years() > 0
    )
    log_tenor = F.log1p(tenor_in_years()).alias("log_tenor")
    return valid_trades.select("trade_id", "currency", "fixed_rate", log_tenor)


def fit_rate_curves(points: DataFrame) -> DataFrame:
    """Fit ``fixed_rate = intercept + slope * ln(1 + years)`` for each currency."""
    return _fit_linear_regressions(
        points, ("currency",), F.col("fixed_rate").cast("double"), F.col("log_tenor")
    )


def flag_off_market(
    points: DataFrame, curves: DataFrame, max_deviations: float = 3
) -> DataFrame:
    """Add ``fitted_rate`` and flag trades more than ``max_deviations`` RMS errors away from it."""
    fitted_rate = F.col("intercept") + F.col("slope") * F.col("log_tenor")
    tolerance = F.greatest(max_deviations * F.col("rms_error"), F.lit(EPSILON))
    return points.join(curves, "currency").select(
        "trade_id",
        "currency",
        "fixed_rate",
        fitted_rate.alias("fitted_rate"),
        (F.abs(F.col("fixed_rate") - fitted_rate) > tolerance).alias("off_market"),
    )
