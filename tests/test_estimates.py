"""Test sketch estimates against exact results, and ML models against holdout data."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.support.compare import assert_rows, query
from tests.support.frames import create_df
from tiffin.catalog import DM_SETTLEMENT_REPORT
from tiffin.jobs.sql import statement
from tiffin.models import deliveries, turnover
from tiffin.plans.views import Preview
from tiffin.reports import sales

CUTOFF = datetime(2024, 3, 1)
FORECAST_START = date(2024, 3, 18)
EXAMPLES_SCHEMA = (
    "order_key string, order_ts timestamp_ntz, restaurant_id string, courier_id string, "
    "rate int, minutes double"
)
SETTLEMENTS_SCHEMA = (
    "restaurant_id string, settlement_date date, orders_total_sum decimal(14,2)"
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def view(spark, data_dir):
    return Preview.of_folder(spark, data_dir)


@pytest.fixture(scope="module")
def delivered(data_dir):
    orders_pdf = query(statement("dm_orders"), data_dir).df()
    deliveries_pdf = query(statement("dm_deliveries"), data_dir).df()
    joined_pdf = (
        orders_pdf.merge(deliveries_pdf, on="delivery_id")
        .set_index("order_key")
        .sort_index()
    )
    return joined_pdf.assign(
        seconds=(joined_pdf.delivery_ts - joined_pdf.order_ts).dt.total_seconds()
    )


def test_customer_estimates_are_close_and_order_counts_exact(view, data_dir):
    orders_pdf = (
        query(statement("order_records"), data_dir)
        .df()
        .query("order_status == 'CLOSED'")
    )
    orders_pdf = orders_pdf.dropna(subset=["restaurant_id", "user_id", "order_ts"])
    expected = {
        key: (len(group), group.user_id.nunique())
        for period in (orders_pdf.order_ts.dt.strftime("%Y-%m"), "all")
        for key, group in orders_pdf.assign(period=period).groupby(
            ["restaurant_id", "period"]
        )
    }
    estimates = sales.customer_estimates(sales.customer_sketches(view)).collect()
    assert_rows(
        [row[:3] for row in estimates], [(*key, expected[key][0]) for key in expected]
    )
    for row in estimates:
        assert row.customers == pytest.approx(expected[row[:2]][1], rel=0.05, abs=1)


def test_quantiles_are_observed_durations_within_rank_tolerance(view, delivered):
    by_restaurant = delivered.query("seconds >= 0").groupby("restaurant_id").seconds
    rows = sales.delivery_time_quantiles(view).collect()
    assert_rows([row[:2] for row in rows], by_restaurant.size().items())
    for restaurant, count, *estimates in rows:
        durations = sorted(by_restaurant.get_group(restaurant) // 1)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in durations[min_rank - 1 : max_rank]


def test_delivery_time_model_outperforms_median_baseline(view, delivered, tmp_path):
    predictions_df = deliveries.predict_delivery_times(
        deliveries.build_examples(view), CUTOFF, str(tmp_path)
    )
    predictions_pdf = predictions_df.toPandas().set_index("order_key").sort_index()
    minutes = (delivered.seconds / 60).where(lambda value: (value > 0) & (value <= 240))
    y_train = minutes[delivered.order_ts < CUTOFF]
    y_test = minutes[delivered.order_ts >= CUTOFF]
    np.testing.assert_allclose(predictions_pdf.actual_minutes, y_test)
    assert predictions_pdf.predicted_minutes.between(1, 240).all()
    model_mae = (predictions_pdf.predicted_minutes - y_test).abs().mean()
    baseline_mae = (y_train.median() - y_test).abs().mean()
    assert model_mae <= 0.6 * baseline_mae


def test_low_rating_model_has_high_auc_and_outperforms_base_rate(
    view, delivered, tmp_path
):
    predictions_df = deliveries.predict_low_ratings(
        deliveries.build_examples(view), CUTOFF, str(tmp_path)
    )
    predictions_pdf = predictions_df.toPandas().set_index("order_key").sort_index()
    is_low = delivered.rate < 4
    probability = predictions_pdf.low_probability
    y_train = is_low[delivered.order_ts < CUTOFF]
    y_test = is_low[delivered.order_ts >= CUTOFF]
    assert predictions_pdf.is_low.equals(y_test) and probability.between(0, 1).all()
    positive_scores = probability[y_test].values
    negative_scores = probability[~y_test].values
    auc = np.greater.outer(positive_scores, negative_scores).mean()
    assert auc >= 0.85
    assert ((probability - y_test) ** 2).mean() < (
        (y_train.mean() - y_test) ** 2
    ).mean()


@pytest.mark.parametrize("rates", [[], [5], [1, 1, 1]])
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, rates):
    rows = [
        (f"o{n}", datetime(2024, 1, 1), "r1", "c1", rate, 30.0)
        for n, rate in enumerate(rates)
    ]
    examples_df = create_df(
        spark, EXAMPLES_SCHEMA, [*rows, ("new", CUTOFF, "unseen", "unseen", 3, None)]
    )
    [time_row] = deliveries.predict_delivery_times(
        examples_df, CUTOFF, str(tmp_path / "time")
    ).collect()
    [rating_row] = deliveries.predict_low_ratings(
        examples_df, CUTOFF, str(tmp_path / "rating")
    ).collect()
    if rates:
        assert time_row.predicted_minutes == pytest.approx(30)
        assert round(rating_row.low_probability) == (rates[0] < 4)
    else:
        assert (time_row.predicted_minutes, rating_row.low_probability) == (None, None)


def test_forecast_outperforms_seasonal_naive_baseline(view):
    settlements_df = view.table(DM_SETTLEMENT_REPORT)
    totals = {
        (row.restaurant_id, row.settlement_date): float(row.orders_total_sum)
        for row in settlements_df.collect()
    }
    result = turnover.with_actuals(
        turnover.forecast_turnover(settlements_df, FORECAST_START, 14), settlements_df
    ).collect()
    assert len(result) == 14 * len(
        {restaurant for restaurant, day in totals if day < FORECAST_START}
    )
    actual = np.array([totals.get(row[:2], 0) for row in result])
    forecast = np.array([row.forecast_total for row in result])
    baseline = [
        totals.get((row[0], date(2024, 3, 11 + row[1].weekday())), 0) for row in result
    ]
    assert [float(row.actual_total) for row in result] == list(actual)
    assert np.linalg.norm(forecast - actual) <= 0.9 * np.linalg.norm(baseline - actual)
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_forecast_has_no_data_leakage_and_is_non_negative(spark):
    history = [
        ("new", date(2024, 3, 17), Decimal(700)),
        ("refunds", date(1999, 1, 1), Decimal(-5)),
    ]
    future = [
        ("new", FORECAST_START, Decimal(10**9)),
        ("later", FORECAST_START, Decimal(1)),
    ]
    forecast, forecast_with_future = (
        turnover.forecast_turnover(
            create_df(spark, SETTLEMENTS_SCHEMA, rows), FORECAST_START, 7
        ).collect()
        for rows in (history, history + future)
    )
    assert_rows(forecast_with_future, forecast)
    assert (
        all(0 <= row.forecast_total < 700 for row in forecast) and len(forecast) == 14
    )
    assert_rows(
        turnover.forecast_turnover(
            create_df(spark, SETTLEMENTS_SCHEMA, future), FORECAST_START, 7
        ),
        [],
    )
