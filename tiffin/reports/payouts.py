"""Payout statements and comparisons built on the settlement and courier ledger marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tiffin.catalog import (
    DM_COURIER_LEDGER,
    DM_COURIER_LEDGER_PER_ORDER,
    DM_SETTLEMENT_REPORT,
    ORDER_TOTALS,
)
from tiffin.functions.numbers import CENTS, to_cents
from tiffin.functions.times import month_start
from tiffin.operators.groups import summarize
from tiffin.operators.rules import filter_valid_rows
from tiffin.operators.versions import diff_snapshots
from tiffin.plans.marts import LEDGER, SETTLEMENT, STANDARD_TERMS, PayoutTerms
from tiffin.plans.views import View
from tiffin.storage.table import Table

_TOTAL_TYPE = "decimal(24,2)"
_LEDGER_MONTH = "make_date(settlement_year, settlement_month, 1)"


def restatements(
    mart: Table, before_df: DataFrame, after_df: DataFrame, reward_col: str
) -> DataFrame:
    """Diff two snapshots of a mart, returning each row's change type and old and new reward."""
    snapshots = (df.selectExpr(*mart.columns) for df in (before_df, after_df))
    return diff_snapshots(*snapshots, mart.key).selectExpr(
        *mart.key,
        "change",
        f"before.{reward_col} as reward_before",
        f"after.{reward_col} as reward_after",
    )


def ledger_method_gap(view: View) -> DataFrame:
    """Compare monthly payouts between the two ledgers, as per-line minus per-order values."""
    join_keys = list(DM_COURIER_LEDGER.key)
    per_line_df, per_order_df = view.tables(
        DM_COURIER_LEDGER, DM_COURIER_LEDGER_PER_ORDER
    )
    joined_df = per_line_df.alias("per_line").join(
        per_order_df.alias("per_order"), join_keys
    )

    def build_diff_expr(column: str, sql_type: str = CENTS) -> str:
        return f"cast(per_line.{column} - per_order.{column} as {sql_type})"

    return joined_df.selectExpr(
        *join_keys,
        "per_line.orders_count as line_count",
        "per_order.orders_count as order_count",
        "per_line.courier_reward_sum as reward_per_line",
        "per_order.courier_reward_sum as reward_per_order",
        f"{build_diff_expr('courier_tips_sum')} as tips_gap",
        f"{build_diff_expr('rate_avg', 'decimal(4,2)')} as rate_gap",
        f"{build_diff_expr('courier_reward_sum')} as reward_gap",
    )


def courier_tier_outlook(view: View) -> DataFrame:
    """For each payout below the top tier, return the gap to the next tier and its extra commission.

    ``top_ratings_needed`` is the number of additional five-star lines needed for ``next_rating``.
    ``commission_gain`` is the extra commission that tier would pay on the month's existing orders.
    """
    tier_structs = ", ".join(
        f"struct(cast({rating:f} as decimal(4,2)) as rating, {share:f} as share, {minimum} as least)"
        for rating, share, minimum in sorted(STANDARD_TERMS.tiers)
    )
    next_tier = f"get(filter(array({tier_structs}), tier -> rate_sum < orders_count * tier.rating), 0)"
    monthly_df = filter_valid_rows(view.candidates(DM_COURIER_LEDGER)).selectExpr(
        "*", f"{next_tier} as next"
    )
    ratings_needed = "ceil((orders_count * next.rating - rate_sum) / (5 - next.rating))"
    return monthly_df.filter("next is not null").selectExpr(
        *DM_COURIER_LEDGER.key,
        "rate_avg",
        "next.rating as next_rating",
        f"bigint({ratings_needed}) as top_ratings_needed",
        f"{to_cents('greatest(total * next.share, next.least) - commission')} as commission_gain",
    )


def terms_impact(view: View, proposed_terms: PayoutTerms) -> DataFrame:
    """Compare payouts under the standard terms and ``proposed_terms``, per mart and month."""
    totals_df = view.kept(ORDER_TOTALS)
    impact_dfs = []
    for mart, month_expr, reward_col in (
        (SETTLEMENT, month_start("settlement_date"), "restaurant_reward_sum"),
        (LEDGER, _LEDGER_MONTH, "courier_reward_sum"),
    ):
        payees_df = view.table(mart.payees)
        before_df = filter_valid_rows(mart.build(totals_df, payees_df, STANDARD_TERMS))
        after_df = filter_valid_rows(mart.build(totals_df, payees_df, proposed_terms))
        impact_dfs.append(
            summarize(
                restatements(mart.table, before_df, after_df, reward_col),
                [f"'{mart.table.name}' as mart", f"{month_expr} as report_month"],
                "count_if(not reward_before <=> reward_after) as changed_payouts",
                "nvl(sum(reward_before), 0) as paid_before",
                "nvl(sum(reward_after), 0) as paid_after",
            )
        )
    return reduce(DataFrame.unionByName, impact_dfs)


def restaurant_monthly_statement(view: View) -> DataFrame:
    """Aggregate each restaurant's daily settlements by month, with a running reward total.

    Sums the already rounded daily amounts, so the statement reconciles with them to the cent.
    """
    monthly_df = summarize(
        view.table(DM_SETTLEMENT_REPORT),
        [
            "restaurant_id",
            "restaurant_name",
            f"{month_start('settlement_date')} as statement_month",
        ],
        "count(*) as settled_days",
        "count_if(restaurant_reward_sum < 0) as negative_days",
        "sum(orders_count) as orders_count",
        "sum(orders_total_sum) as orders_total_sum",
        "sum(order_processing_fee) as order_processing_fee",
        "sum(restaurant_reward_sum) as restaurant_reward_sum",
    )
    # Each window partition has one row per month, so high-volume restaurants cause no skew.
    window_spec = "partition by restaurant_id order by statement_month"
    running_total = f"sum(restaurant_reward_sum) over ({window_spec})"
    return monthly_df.selectExpr(
        "*", f"cast({running_total} as {_TOTAL_TYPE}) as reward_to_date"
    )


def monthly_platform_margin(view: View) -> DataFrame:
    """Compute the monthly platform margin: processing fees plus tips, minus courier payouts.

    The ledger's own fee column is excluded to avoid double-counting fees on the same orders.
    """
    settlements_df, ledger_df = view.tables(DM_SETTLEMENT_REPORT, DM_COURIER_LEDGER)
    cash_flows_df = settlements_df.selectExpr(
        f"{month_start('settlement_date')} as report_month",
        "order_processing_fee as processing_fees",
        "restaurant_reward_sum as restaurant_payouts",
    ).unionByName(
        ledger_df.selectExpr(
            f"{_LEDGER_MONTH} as report_month",
            "courier_tips_sum as tips_collected",
            "courier_reward_sum as courier_payouts",
        ),
        allowMissingColumns=True,
    )
    sum_exprs = (
        f"coalesce(sum({column}), 0) as {column}"
        for column in cash_flows_df.columns[1:]
    )
    return summarize(cash_flows_df, ["report_month"], *sum_exprs).selectExpr(
        "*",
        f"cast(processing_fees + tips_collected - courier_payouts as {_TOTAL_TYPE}) as margin",
    )
