"""Tests for settlement and courier ledger calculations, using hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pandas as pd

from tests.support.chaos import NAMES
from tests.support.compare import assert_rows
from tests.support.frames import create_df
from tests.support.world import make_five_order_dataset
from tiffin.catalog import ORDER_TOTALS
from tiffin.jobs.marts import payout_terms_change
from tiffin.plans import marts
from tiffin.plans.views import Preview
from tiffin.reports import payout_export


def parse_amounts(text):
    return map(Decimal, text.split())


def build(spark, mart, orders, terms=marts.STANDARD_TERMS):
    """Build a mart from order tuples of (payee, year, line count, rating, total, points spent)."""
    ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in ORDER_TOTALS.columns.items()
    )
    order_totals = [
        (
            "o",
            "CLOSED",
            datetime(year, 1, 1),
            payee,
            payee,
            rating,
            Decimal(0),
            line_count,
        )
        + (Decimal(total), Decimal(points_spent), Decimal(0))
        for payee, year, line_count, rating, total, points_spent in orders
    ]
    key_col, name_col = list(mart.table.columns)[:2]
    payees_df = create_df(
        spark,
        f"{key_col} string, {name_col} string",
        {(order[0], "") for order in orders},
    )
    return mart.build(create_df(spark, ddl, order_totals), payees_df, terms)


def test_five_order_payouts_match_hand_calculated_values(spark, tmp_path):
    preview = Preview.of_folder(spark, make_five_order_dataset().write(tmp_path))
    settlement_df, per_line_df, per_order_df = preview.tables(
        *(mart.table for mart in marts.MARTS)
    )
    # Subtracting the rounded fee would give 1212.87.
    settlement_row = (
        "r1",
        "Ramen",
        date(2023, 1, 10),
        2,
        *parse_amounts("1750.50 100 32.50 437.63 1212.88"),
    )
    assert_rows(settlement_df, [settlement_row])
    c1_prefix = ("c1", "O'Neil", 2023, 1)
    cancelled_row = ("c2", "Иван", 2023, 1, 1, *parse_amounts("3000 5 750 300 0 300"))
    assert_rows(
        per_line_df,
        [
            (*c1_prefix, 3, *parse_amounts("1750.50 4.33 437.63 150 220 359")),
            cancelled_row,
        ],
    )
    assert_rows(
        per_order_df,
        [
            (*c1_prefix, 2, *parse_amounts("1750.50 4 437.63 300 120 414")),
            cancelled_row,
        ],
    )


def test_lower_fee_and_full_tip_share_increase_affected_payouts(spark, tmp_path):
    impact_df = payout_terms_change(
        spark, make_five_order_dataset().write(tmp_path), Decimal("0.2"), Decimal(1)
    )
    assert_rows(
        impact_df,
        [
            (
                "dm_settlement_report",
                date(2023, 1, 1),
                1,
                *parse_amounts("1212.88 1300.40"),
            ),
            ("dm_courier_ledger", date(2023, 1, 1), 1, *parse_amounts("659 670")),
        ],
    )


def test_tiers_use_inclusive_lower_bound_and_unrounded_rating(spark):
    line_counts_by_avg_rating = {
        "3.999": {3: 1, 4: 999},
        "4": {3: 1, 5: 1},
        "4.496": {4: 504, 5: 496},
        "4.5": {4: 1, 5: 1},
        "4.9": {4: 1, 5: 9},
    }
    orders = [
        (mean, 2023, line_count, rating, 5000, 0)
        for mean, line_counts in line_counts_by_avg_rating.items()
        for rating, line_count in line_counts.items()
    ]
    ledger_df = build(spark, marts.LEDGER, orders)
    ledger_df = ledger_df.select("courier_id", "rate_avg", "courier_order_sum")
    expected = ["4.00 500", "4.00 700", "4.50 700", "4.50 800", "4.90 1000"]
    assert_rows(
        ledger_df,
        [
            (mean, *parse_amounts(row))
            for mean, row in zip(line_counts_by_avg_rating, expected)
        ],
    )


def test_amounts_are_rounded_once(spark):
    # The fee is 0.0049975, which becomes 0.01 if first rounded to five decimal places.
    orders = [("a", 2023, 1, 5, "0.01999", 0), ("b", 2023, 1, 5, "0.02", "0.02")]
    settlement_df = build(spark, marts.SETTLEMENT, orders)
    assert_rows(
        settlement_df.select(
            "restaurant_id", "order_processing_fee", "restaurant_reward_sum"
        ),
        [("a", *parse_amounts("0.00 0.01")), ("b", *parse_amounts("0.01 -0.01"))],
    )
    # The commission is 500.0049995, which becomes 500.01 if first rounded to six decimal places.
    for mart in (marts.LEDGER, marts.LEDGER_PER_ORDER):
        ledger_df = build(spark, mart, [("a", 2023, 1, 3, "10000.09999", 0)])
        assert_rows(ledger_df.select("courier_reward_sum"), [parse_amounts("500.00")])


def test_constraint_violations_are_listed_in_failed_rules(spark):
    orders = [
        ("ok", 2022, 1, 5, "-0.004", 0),
        ("bad_year", 2021, 1, 5, 1, 0),
        ("bad_year,negative_amount", 2500, 1, 5, "-0.005", 0),
        ("too_large", 2499, 1, 5, "999999999999.995", 0),
        ("negative_amount,too_large", 2023, 1, 5, "-99999999999999", 0),
    ]
    ledger_df = build(spark, marts.LEDGER, orders).select("courier_id", "failed_rules")
    assert_rows(ledger_df, [(name, name.replace("ok", "")) for name, *_ in orders])
    settlement_df = build(spark, marts.SETTLEMENT, orders).select(
        "restaurant_id", "failed_rules"
    )
    assert_rows(
        settlement_df,
        [(name, "too_large" * ("too_large" in name)) for name, *_ in orders],
    )


def test_payout_terms_are_configurable(spark):
    flat_tiers = (marts.CommissionTier(Decimal(0), Decimal("0.0125"), Decimal(1)),)
    terms = marts.PayoutTerms(
        processing_fee=Decimal("0.3"), tiers=flat_tiers, first_year=1990
    )
    for mart in (marts.LEDGER, marts.LEDGER_PER_ORDER):
        ledger_df = build(spark, mart, [("a", 1999, 1, 5, 1000, 0)], terms)
        payouts_df = ledger_df.select(
            "outcome", "order_processing_fee", "courier_order_sum"
        )
        assert_rows(payouts_df, [("loaded", *parse_amounts("300 12.50"))])


def test_export_round_trips_and_overwrites_previous_export(
    spark, tmp_path, many_partitions
):
    names = [
        *NAMES,
        "\\",
        '"',
        '""',
        "\r\n",
        "#",
        "a\0b",
        "\ufeff",
        "\\N",
        " ",
        "courier_name",
    ]
    rows = [
        (2024, month, name, name, *parse_amounts("999999999999.99 0.00 0.01"))
        for month in (2, 10)
        for name in sorted(names)
    ]
    ddl = ", ".join(
        f"{name} {data_type}"
        for name, data_type in list(payout_export.EXPORT_COLUMNS.items())[1:]
    )
    payout_export.write_export(
        create_df(spark, ddl, [(2023, *rows[0][1:])]), str(tmp_path)
    )
    export_path = payout_export.write_export(
        create_df(spark, ddl, reversed(rows)), str(tmp_path)
    )
    expected = [(line_no, *row) for line_no, row in enumerate(rows, start=1)]
    assert_rows(payout_export.read_export(spark, str(tmp_path)), expected)
    reader = spark.read.options(
        header=True, multiLine=True, escape='"', recursiveFileLookup=True
    )
    assert reader.csv(str(tmp_path)).count() == len(rows)
    files = list(
        Path(export_path).glob("settlement_year=2024/settlement_month=*/*.csv")
    )
    assert files and all(
        pd.read_csv(file)["line_no"].is_monotonic_increasing for file in files
    )
