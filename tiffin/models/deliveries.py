"""Models that predict delivery duration and the probability of a low customer rating."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.catalog import DM_DELIVERIES, DM_ORDERS
from tiffin.functions.times import to_sql_literal, seconds_between
from tiffin.models.effects import EffectsModel
from tiffin.plans.marts import orders_with_deliveries
from tiffin.plans.views import View
from tiffin.runtime.scratch import keep

# Longer durations are outliers caused by redated orders and clock errors, not slow couriers.
MAX_PLAUSIBLE_MINUTES = 240
# Ratings below this threshold move a courier toward the lowest payout tier.
GOOD_RATING = 4

# Trained on log(minutes), which keeps predictions positive and near the median.
DELIVERY_TIME_MODEL = EffectsModel(
    "gaussian",
    features=[
        *(f"hour(order_ts) = {hour}" for hour in range(24)),
        *(f"weekday(order_ts) = {day}" for day in range(7)),
    ],
    groups={"restaurant_id": 2, "courier_id": 3},
)
LOW_RATING_MODEL = EffectsModel(
    "binomial",
    features=["nvl(ln(1 + minutes) - ln(60), 0)", "minutes is null"],
    groups={"courier_id": 1.5},
)


def build_examples(view: View) -> DataFrame:
    """Return each loaded order with its delivery ``rate`` and ``minutes`` (null if implausible)."""
    minutes_expr = f"double({seconds_between('order_ts', 'delivery_ts')}) / 60"
    orders_df = orders_with_deliveries(*view.tables(DM_ORDERS, DM_DELIVERIES))
    return keep(
        orders_df.selectExpr("*", f"{minutes_expr} as elapsed").selectExpr(
            "order_key",
            "order_ts",
            "restaurant_id",
            "courier_id",
            "rate",
            f"if(elapsed > 0 and elapsed <= {MAX_PLAUSIBLE_MINUTES}, elapsed, null) as minutes",
        )
    )


def _train_test_split(orders_df: DataFrame, cutoff: datetime) -> list[DataFrame]:
    return [
        orders_df.filter(f"order_ts {operator} {to_sql_literal(cutoff)}")
        for operator in ("<", ">=")
    ]


def predict_delivery_times(
    orders_df: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on ``build_examples`` rows before the cutoff and predict minutes for the rest."""
    history_df, test_df = _train_test_split(orders_df, cutoff)
    train_df = history_df.filter("minutes is not null").selectExpr(
        "*", "ln(minutes) as label"
    )
    return DELIVERY_TIME_MODEL.train_and_predict(
        train_df, test_df, model_dir
    ).selectExpr(
        "order_key", "minutes as actual_minutes", "exp(prediction) as predicted_minutes"
    )


def predict_low_ratings(
    orders_df: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on ``build_examples`` rows before the cutoff and predict low-rating risk for the rest."""
    history_df, test_df = _train_test_split(
        orders_df.selectExpr("*", f"rate < {GOOD_RATING} as is_low"), cutoff
    )
    train_df = history_df.selectExpr("*", "double(is_low) as label")
    return LOW_RATING_MODEL.train_and_predict(train_df, test_df, model_dir).selectExpr(
        "order_key", "courier_id", "is_low", "prediction as low_probability"
    )
