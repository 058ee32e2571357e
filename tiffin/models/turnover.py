"""Daily turnover forecasts per restaurant, used to plan cash for settlements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tiffin.functions.times import to_sql_literal
from tiffin.operators.groups import summarize

# Half-life of the exponential decay applied to past turnover.
HALF_LIFE_DAYS = 14
# A new restaurant's first orders are averaged over at least this many days.
MIN_HISTORY_DAYS = 7
# Number of history rows at which weekly seasonality gets 50% weight.
PATTERN_PRIOR_ROWS = 100


def forecast_turnover(
    settlements_df: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Return a daily ``forecast_total`` for each restaurant with a settlement before ``start``.

    The forecast is the restaurant's exponentially weighted daily mean, with missing days counted as
    zero, times the weekly seasonality of all restaurants. Rows on or after ``start`` are ignored.
    """
    history_df = settlements_df.filter(
        f"settlement_date < {to_sql_literal(start)}"
    ).selectExpr(
        "restaurant_id",
        "weekday(settlement_date) as weekday",
        f"datediff({to_sql_literal(start)}, settlement_date) - 1 as age",
        "double(greatest(orders_total_sum, 0)) as turnover",
    )
    decay = f"{0.5 ** (1 / HALF_LIFE_DAYS)}D"
    total_weight = f"(1 - pow({decay}, greatest(max(age) + 1, {MIN_HISTORY_DAYS}))) / (1 - {decay})"
    levels_df = summarize(
        history_df,
        ["restaurant_id"],
        f"sum(turnover * pow({decay}, age)) / ({total_weight}) as level",
    )
    seasonality = ", ".join(f"{factor}D" for factor in _weekly_seasonality(history_df))
    dates_expr = f"sequence({to_sql_literal(start)}, date_add({to_sql_literal(start)}, {horizon_days - 1:d}))"
    return levels_df.selectExpr(
        "*", f"explode({dates_expr}) as forecast_date"
    ).selectExpr(
        "restaurant_id",
        "forecast_date",
        f"level * array({seasonality})[weekday(forecast_date)] as forecast_total",
    )


def _weekly_seasonality(history_df: DataFrame) -> list[float]:
    """Return turnover factors for Monday to Sunday, relative to an average day."""
    weekday_stats = summarize(
        history_df, ["weekday"], "sum(turnover) as total", "count(*) as n"
    ).collect()
    totals = {row.weekday: row.total for row in weekday_stats}
    average = sum(totals.values()) / 7
    row_count = sum(row.n for row in weekday_stats)
    if not average:
        return [1.0] * 7
    weight = row_count / (row_count + PATTERN_PRIOR_ROWS)
    return [
        1 - weight + weight * totals.get(weekday, 0) / average for weekday in range(7)
    ]


def with_actuals(forecasts_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Join each day's ``actual_total`` to its forecast, using zero if there is no settlement."""
    actuals_df = settlements_df.selectExpr(
        "restaurant_id", "settlement_date as forecast_date", "orders_total_sum"
    )
    return forecasts_df.join(
        actuals_df, ["restaurant_id", "forecast_date"], "left"
    ).selectExpr(
        "restaurant_id",
        "forecast_date",
        "nvl(orders_total_sum, 0) as actual_total",
        "forecast_total",
    )
