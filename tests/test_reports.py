"""Tests for reports, using hand-calculated results. The malformed pages are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows
from tests.support.world import (
    SourceDataset,
    at,
    make_five_order_dataset,
    make_base_dataset,
)
from tiffin.jobs import analytics, extraction, marts, quality, staging
from tiffin.plans.views import Preview
from tiffin.reports import reconciliation
from tiffin.reports.quality import duplicate_keys, orphan_references

DAY_1, DAY_2, DAY_3 = (at(f"2023-03-0{day}") for day in (1, 2, 3))
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def test_failed_and_missing_pages_are_reported_as_lost(spark, tmp_path):
    dataset = SourceDataset()
    page = [{"_id": "c1"}]
    report_path = str(tmp_path / "report")
    polls = {
        1: [(0, page), (100, page), (150, [])],
        2: [(0, None), (0, page), (50, []), (150, "<html>")],
        3: [(0, "[{"), (0, None), (50, page)],
        4: [(0, [])],
    }
    for poll_id, responses in polls.items():
        for offset, body in responses:
            dataset.page(poll_id, offset, body)
    source_dir = dataset.write(tmp_path)
    assert_rows(
        extraction.courier_poll_health(spark, source_dir).drop("fetched_ts"),
        [
            (1, 3, 0, 1, False),
            (2, 1, 1, 0, True),
            (3, 2, 2, 1, False),
            (4, 0, 0, 0, True),
        ],
    )
    extraction.scan_courier_pages(spark, source_dir, report_path)
    assert_rows(spark.read.parquet(report_path), [(1, 50, 0), (3, 0, 2)])


def test_tier_outlook_targets_next_tier_for_boundary_rating(spark, tmp_path):
    dataset = make_base_dataset()
    for courier, ratings in {"c1": [4, 5], "c2": [3], "c3": [5]}.items():
        for rating in ratings:
            dataset.sale(
                f"{courier}-{rating}",
                "2023-01-10",
                price=1500,
                courier=courier,
                rate=rating,
            )
    outlook_df = marts.courier_tier_outlook(spark, dataset.write(tmp_path))
    # c1: eight more 5-star ratings give an average of 49/10, raising the payout from 240 to 300.
    # c2: one more gives an average of 8/2, raising the payout from 100 to 150.
    assert_rows(
        outlook_df.drop("settlement_year", "settlement_month"),
        [("c1", Decimal("4.5"), Decimal("4.9"), 8, 60), ("c2", 3, 4, 1, 50)],
    )


def test_revision_log_includes_only_versions_that_affect_payouts(spark, tmp_path):
    dataset = SourceDataset()
    order_ts = at("2023-01-10 12:00")
    dataset.order("o1", order_ts, [("p1", 2, 10)])
    dataset.now = DAY_2
    dataset.order(
        "o1", order_ts, [("p2", 1, 20), ("p3", "two", 5)], comment="same value"
    )
    dataset.order("o2", order_ts, [])
    dataset.now = DAY_3
    dataset.order("o1", order_ts, [], "CANCELLED")
    revisions_df = extraction.order_revision_log(spark, dataset.write(tmp_path))
    assert_rows(
        revisions_df, [("o1", DAY_3, "CLOSED", "CANCELLED", order_ts, order_ts, 20, 0)]
    )


def test_price_changes_are_detected_at_cent_precision_and_across_menu_gaps(
    spark, tmp_path
):
    dataset = SourceDataset()
    dataset.restaurant("r1", "Ramen", fine=1, back=5)
    dataset.now = DAY_2
    dataset.restaurant("r1", "Ramen", fine="1.004")
    dataset.now = DAY_3
    dataset.restaurant("r1", "Ramen", fine="1.005", back=None)
    assert_rows(
        extraction.menu_price_changes(spark, dataset.write(tmp_path)),
        [("r1", "fine", DAY_3, 1, Decimal("1.01")), ("r1", "back", DAY_3, 5, None)],
    )


def test_lookback_window_is_exactly_seven_days(spark, tmp_path):
    dataset = SourceDataset()
    for dataset.now, rating in (DAY_1, 3), (DAY_2, 5):
        dataset.delivery("inside", "o1", "2023-02-23 00:00:00", rate=rating)
        dataset.delivery("outside", "o2", "2023-02-22 23:59:59.999999", rate=rating)
        dataset.delivery("never", "o3", "soon")
    assert_rows(
        extraction.deliveries_lookback_load(spark, dataset.write(tmp_path)),
        [
            ("inside", "c1", 5, 0, DAY_2, 2, False),
            ("outside", "c1", 3, 0, DAY_1, 1, True),
        ],
    )


def test_id_cursor_misses_updates_and_inserts_with_lower_ids(spark, tmp_path):
    dataset = SourceDataset()
    snapshots = {
        "bonus_ranks": {1: 1, 5: 1, 6: 1},
        "bonus_ranks_later": {1: 2, 3: 1, 5: -1, 9: 1},
    }
    for table, percent_by_rank in snapshots.items():
        for rank_id, percent in percent_by_rank.items():
            dataset.add(table, rank_id, "rank", Decimal(percent), Decimal(0))
    missed_df = staging.missed_rank_edits(spark, dataset.write(tmp_path))
    assert_rows(
        missed_df.select(
            "id", "missed", "stale_bonus_percent", "current_bonus_percent"
        ),
        [(1, "updated", 1, 2), (3, "inserted", None, 1)],
    )


def test_stored_sketches_count_returning_customer_once(spark, tmp_path):
    dataset = SourceDataset()
    for i, (month, user) in enumerate(
        [(1, "a"), (1, "a"), (1, ""), (2, "a"), (2, "b")]
    ):
        dataset.order(f"o{i}", f"2023-0{month}-10 12:00", [], user=user)
    assert_rows(
        analytics.approx_restaurant_customers(spark, dataset.write(tmp_path)),
        [("r1", "2023-01", 3, 2), ("r1", "2023-02", 2, 2), ("r1", "all", 5, 3)],
    )


def test_malformed_document_is_quarantined_once_and_released_when_corrected(
    spark, tmp_path
):
    dataset = SourceDataset()
    for dataset.now in DAY_1, DAY_2:
        for user in "mended", "broken":
            dataset.add("user_docs", user, dataset.now, '{"name": "cut')
    dataset.now = DAY_3
    dataset.user("mended")
    report_df = quality.held_rows_report(spark, dataset.write(tmp_path))
    assert_rows(report_df, [("stg_users", "quarantined", "malformed_document", 1)])


@pytest.fixture(scope="module")
def disputed(spark, tmp_path_factory):
    """Preview the five-order dataset plus a sixth order with every kind of source mismatch."""
    dataset = make_five_order_dataset()
    items = [
        ("p1", 1, 400),
        ("p1", 2, 510),
        ("p9", 1, 7),
        (None, 1, 3),
        ("p2", "two", 250.5),
    ]
    dataset.order("o6", "2023-02-28 23:59:59", items)
    dataset.delivery("d6", "o6", "2023-03-01 00:10:00")
    dataset.delivery("d7", "o6", "2023-03-01 00:20:00", "stranger")
    dataset.payment("o6", p1=(0, 0), p2=(0, 0), p3=(0, 0))
    dataset.payment("o7", p1=(0, 0))
    return Preview.of_folder(spark, dataset.write(tmp_path_factory.mktemp("disputed")))


def test_every_closed_line_is_settled_or_has_one_exclusion_reason(disputed):
    assert_rows(
        reconciliation.settlement_coverage(disputed),
        [
            (JANUARY, "settled", 3, Decimal("1750.5")),
            (FEBRUARY, "settled", 1, 1020),
            (FEBRUARY, "repeated_line", 1, 400),
            (FEBRUARY, "unknown_product", 1, 7),
            (FEBRUARY, "no_product_id", 1, 3),
            (FEBRUARY, "bad_amount", 1, 0),
            (FEBRUARY, "order_not_loaded", 1, 1000),
            (FEBRUARY, "no_payment", 1, 500),
        ],
    )


def test_reports_unmatched_lines_and_payments(disputed):
    assert_rows(
        reconciliation.unmatched_lines_and_payments(disputed),
        [
            ("o5", "p1", "order_not_paid"),
            ("o6", "p9", "product_not_paid"),
            ("o6", "p3", "product_not_ordered"),
            ("o7", "p1", "order_without_lines"),
        ],
    )


def test_overcharges_and_undercharges_offset_each_other(disputed):
    assert_rows(
        reconciliation.menu_price_gaps(disputed),
        [("p1", "r1", 500, 5, 2, 400, 510, -80)],
    )


def test_reports_duplicate_keys_and_orphan_references(disputed):
    duplicates = [
        ("deliveries_per_order", "o6", "", 2),
        ("lines_per_product", "o6", "p1", 2),
    ]
    assert_rows(duplicate_keys(disputed), duplicates)
    orphans = [("delivery_courier", "stranger", 1), ("line_product", "p9", 1)]
    assert_rows(orphan_references(disputed), orphans)
