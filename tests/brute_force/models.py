import numpy as np

from tests.brute_force import register_expected
from tests.brute_force.data import by, group, drop_nulls, get_fields, years
from tests.support import Approx


@register_expected(
    "trade_id string, currency string, fixed_rate decimal(10,8),"
    " fitted_rate double, off_market boolean"
)
def rate_curve_outliers(tables):
    quoted_trades = [
        t
        for t in drop_nulls(tables.current, "currency fixed_rate")
        if (years(t) or 0) > 0
    ]
    for trades in group(quoted_trades, by("currency")).values():
        log_tenors = np.log1p([years(trade) for trade in trades])
        rates = np.array([float(trade.fixed_rate) for trade in trades])
        if len(trades) >= 10 and len(set(log_tenors)) >= 2:
            fitted_rates = np.polyval(np.polyfit(log_tenors, rates, 1), log_tenors)
            threshold = max(3 * np.sqrt(np.mean((rates - fitted_rates) ** 2)), 0.000001)
            for trade, fitted_rate, abs_residual in zip(
                trades, fitted_rates, abs(rates - fitted_rates)
            ):
                model_fields = Approx(fitted_rate), bool(abs_residual > threshold)
                yield *get_fields(trade, "trade_id currency fixed_rate"), *model_fields
