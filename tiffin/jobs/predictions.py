"""Model backtests: train on history up to a cutoff and predict the period after it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.catalog import DM_SETTLEMENT_REPORT
from tiffin.models import deliveries, turnover
from tiffin.plans.views import Preview
from tiffin.runtime.scratch import Scratch, keep

DEFAULT_CUTOFF = datetime(2024, 3, 1)


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict delivery minutes for post-cutoff orders from order time, restaurant and courier."""
    examples_df = deliveries.build_examples(Preview.of_folder(spark, data_dir))
    return deliveries.predict_delivery_times(examples_df, cutoff, Scratch(spark).root)


def low_rating_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each post-cutoff delivery's risk of a rating below 4 from duration and courier."""
    examples_df = deliveries.build_examples(Preview.of_folder(spark, data_dir))
    return deliveries.predict_low_ratings(examples_df, cutoff, Scratch(spark).root)


def settlement_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 18), days: int = 14
) -> DataFrame:
    """Forecast each restaurant's daily turnover from ``start`` onward and join the actuals."""
    settlements_df = keep(
        Preview.of_folder(spark, data_dir).table(DM_SETTLEMENT_REPORT)
    )
    return turnover.with_actuals(
        turnover.forecast_turnover(settlements_df, start, days), settlements_df
    )
