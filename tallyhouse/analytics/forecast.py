"""Closing balance forecasts from each account's linear trend and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.dates import ONE_DAY, Period, literal
from tallyhouse.quality.continuity import ACCOUNT_DAY_KEY, known_closings

HORIZON_DAYS = 7


def fit_account_trends(history: DataFrame) -> DataFrame:
    """Fit a daily slope (`drift`) and weekday intercepts (`levels`) per account by least squares.

    With one intercept per weekday, the optimal slope is the pooled within-weekday slope, so the
    fit takes two aggregations and needs no solver.
    """
    weekday_stats_df = (
        history.select(
            "*", *named(x="unix_date(effective_date)", y="double(account_out_sum)")
        )
        .groupBy("account_rk", *named(weekday="weekday(effective_date)"))
        .agg(
            *named(
                centre="struct(avg(x) AS x, avg(y) AS y)",
                sxx="regr_sxx(y, x)",
                sxy="regr_sxy(y, x)",
                last_day="max(effective_date)",
                last_sum="max_by(account_out_sum, effective_date)",
            )
        )
    )
    return (
        weekday_stats_df.groupBy("account_rk")
        .agg(
            *named(
                drift="coalesce(try_divide(sum(sxy), sum(sxx)), 0D)",
                centres="map_from_entries(collect_list(struct(weekday, centre)))",
                last_date="max(last_day)",
                last_out_sum="max_by(last_sum, last_day)",
            )
        )
        .select(
            "*",
            *named(levels="transform_values(centres, (day, c) -> c.y - drift * c.x)"),
        )
        .drop("centres")
    )


def forecast_closing_balances(
    daily_sums: DataFrame, cutoff: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the `days` after `cutoff` from history up to it, with actuals where available.

    Balances behave like a random walk, so the forecast starts from the last known closing balance
    rather than the fitted line, then adds the drift and the difference in weekday intercepts.
    """
    horizon = Period(cutoff + ONE_DAY, cutoff + days * ONE_DAY)
    trends_df = fit_account_trends(
        known_closings(daily_sums.filter(f"effective_date <= {literal(cutoff)}"))
    )
    seasonality_expr = (
        "try_element_at(levels, weekday(effective_date)) - levels[weekday(last_date)]"
    )
    change_expr = f"drift * datediff(effective_date, last_date) + coalesce({seasonality_expr}, 0D)"
    forecast_df = trends_df.select(
        "*", *named(effective_date=horizon.each_day())
    ).select(
        *ACCOUNT_DAY_KEY,
        "last_out_sum",
        *named(forecast_out_sum=f"double(last_out_sum) + {change_expr}"),
    )
    actuals_df = known_closings(daily_sums.filter(horizon.holds("effective_date")))
    return forecast_df.join(actuals_df, ACCOUNT_DAY_KEY, "left").selectExpr(
        *ACCOUNT_DAY_KEY,
        "account_out_sum AS actual_out_sum",
        "last_out_sum",
        "forecast_out_sum",
    )
