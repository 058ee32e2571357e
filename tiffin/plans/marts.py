"""Restaurant settlement and courier payout marts.

All calculations use exact decimal arithmetic. Tiers and formulas use unrounded values, and each
column is rounded once at the end, half away from zero. Output rows include a validation result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame

from tiffin.catalog import (
    DM_COURIER_LEDGER,
    DM_COURIER_LEDGER_PER_ORDER,
    DM_COURIERS,
    DM_RESTAURANTS,
    DM_SETTLEMENT_REPORT,
    ORDER_TOTALS,
)
from tiffin.functions.numbers import to_cents
from tiffin.operators.groups import summarize
from tiffin.operators.rules import Rule, check
from tiffin.plans.detail import IS_CLOSED
from tiffin.storage.table import Table


class CommissionTier(NamedTuple):
    """A tier paying ``share`` of order value, at least ``minimum``, from a given mean rating up."""

    from_rating: Decimal
    share: Decimal
    minimum: Decimal


@dataclass(frozen=True)
class PayoutTerms:
    """Commercial terms used by the marts. Shares and minimums have up to four decimal places."""

    processing_fee: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")
    tiers: tuple[CommissionTier, ...] = (
        CommissionTier(Decimal("0"), Decimal("0.05"), Decimal("100")),
        CommissionTier(Decimal("4"), Decimal("0.07"), Decimal("150")),
        CommissionTier(Decimal("4.5"), Decimal("0.08"), Decimal("175")),
        CommissionTier(Decimal("4.9"), Decimal("0.10"), Decimal("200")),
    )
    first_year: int = 2022
    last_year: int = 2499

    @property
    def fingerprint(self) -> str:
        """A short hash that identifies the terms a mart was computed with."""
        return sha256(repr(self).encode()).hexdigest()[:16]


STANDARD_TERMS = PayoutTerms()

# Grouping keys that define the grain of each mart.
SETTLEMENT_PERIOD = ("restaurant_id", "date(order_ts) as settlement_date")
LEDGER_PERIOD = (
    "courier_id",
    "smallint(year(order_ts)) as settlement_year",
    "smallint(month(order_ts)) as settlement_month",
)


def _decimal_sum(amount_expr: str, scale: int = 5) -> str:
    """Build a SQL sum cast to 25 integer digits, so Spark does not round later arithmetic."""
    return f"cast(sum({amount_expr}) as decimal({25 + scale},{scale}))"


def _round_to_cents(amount_exprs: Mapping[str, str]) -> list[str]:
    return [f"{to_cents(expr)} as {name}" for name, expr in amount_exprs.items()]


def _overflow_rule(amount_exprs: Mapping[str, str]) -> Rule:
    return Rule("too_large", " or ".join(f"{name} is null" for name in amount_exprs))


def orders_with_deliveries(dm_orders: DataFrame, dm_deliveries: DataFrame) -> DataFrame:
    """Join each order to its delivery's courier, timestamp, rating and tip."""
    delivery_columns = ("delivery_id", "courier_id", "delivery_ts", "rate", "tip_sum")
    return dm_orders.join(dm_deliveries.selectExpr(*delivery_columns), "delivery_id")


def order_totals(
    sales: DataFrame, dm_orders: DataFrame, dm_deliveries: DataFrame
) -> DataFrame:
    """Return each order that has fact rows, with its delivery, ``line_count`` and total amounts."""
    totals = summarize(
        sales,
        ["order_key"],
        "count(*) as line_count",
        "sum(total_sum) as total_sum",
        "sum(bonus_payment) as bonus_payment",
        "sum(bonus_grant) as bonus_grant",
    )
    return orders_with_deliveries(dm_orders, dm_deliveries).join(totals, "order_key")


def with_lines(stored_totals: DataFrame) -> DataFrame:
    """Filter out obsolete rows of the stored order totals, which have a zero ``line_count``."""
    return stored_totals.filter("line_count > 0")


def settlement_report(
    totals: DataFrame, dm_restaurants: DataFrame, terms: PayoutTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute daily payouts per restaurant: closed order value minus bonus payments and the fee.

    The reward is not clamped to zero, so it can be negative on a day paid mostly in points.
    """
    daily_totals = summarize(
        totals.filter(IS_CLOSED),
        SETTLEMENT_PERIOD,
        "count(*) as orders_count",
        f"{_decimal_sum('total_sum')} as total",
        f"{_decimal_sum('bonus_payment')} as bonus_paid",
        f"{_decimal_sum('bonus_grant')} as bonus_granted",
    )
    fee_expr = f"total * {terms.processing_fee:f}"
    amount_exprs = {
        "orders_total_sum": "total",
        "orders_bonus_payment_sum": "bonus_paid",
        "orders_bonus_granted_sum": "bonus_granted",
        "order_processing_fee": fee_expr,
        "restaurant_reward_sum": f"total - bonus_paid - {fee_expr}",
    }
    restaurant_names = dm_restaurants.selectExpr("restaurant_id", "restaurant_name")
    joined = daily_totals.join(restaurant_names, "restaurant_id")
    return check(
        joined.selectExpr("*", *_round_to_cents(amount_exprs)),
        [_overflow_rule(amount_exprs)],
    )


def courier_ledger(
    totals: DataFrame, dm_couriers: DataFrame, terms: PayoutTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute monthly payouts per courier over orders of any status, weighted by line count.

    An order with three lines counts three times towards the order count, the average rating and
    the tips, and the minimum applies once per month. This is the established payout calculation;
    ``courier_ledger_per_order`` follows the written policy instead.
    """
    monthly_totals = summarize(
        totals,
        LEDGER_PERIOD,
        "sum(line_count) as orders_count",
        "sum(rate * line_count) as rate_sum",
        f"{_decimal_sum('total_sum')} as total",
        f"{_decimal_sum('tip_sum * line_count', 2)} as tips",
    )
    tier_exprs = [_commission("total", tier) for tier in sorted(terms.tiers)]
    return _ledger(monthly_totals, tier_exprs, dm_couriers, terms)


def courier_ledger_per_order(
    totals: DataFrame, dm_couriers: DataFrame, terms: PayoutTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute monthly payouts per courier according to the written policy.

    Each order, rating and tip counts once, and the minimum applies per order. The tier depends on
    the monthly aggregate, so the commission is summed for every tier and selected afterwards.
    This needs a single aggregation and avoids a skewed window over a high-volume courier's orders.
    """
    tier_exprs = {
        f"commission_{index}": _decimal_sum(_commission("total_sum", tier), 9)
        for index, tier in enumerate(sorted(terms.tiers))
    }
    monthly_totals = summarize(
        totals,
        LEDGER_PERIOD,
        "count(*) as orders_count",
        "sum(rate) as rate_sum",
        f"{_decimal_sum('total_sum')} as total",
        f"{_decimal_sum('tip_sum', 2)} as tips",
        *(f"{expr} as {name}" for name, expr in tier_exprs.items()),
    )
    return _ledger(monthly_totals, list(tier_exprs), dm_couriers, terms)


def _commission(amount_expr: str, tier: CommissionTier) -> str:
    return f"greatest({amount_expr} * {tier.share:f}, {tier.minimum:f})"


def _ledger(
    monthly_totals: DataFrame,
    tier_exprs: Sequence[str],
    dm_couriers: DataFrame,
    terms: PayoutTerms,
) -> DataFrame:
    """Build the validated ledger from monthly totals and commissions in ascending tier order."""
    commission = tier_exprs[0]
    for tier, expr in zip(sorted(terms.tiers)[1:], tier_exprs[1:]):
        # Compare sums to avoid division, whose rounding could push a rating across a tier boundary.
        commission = (
            f"if(rate_sum >= orders_count * {tier.from_rating:f}, {expr}, {commission})"
        )
    amount_exprs = {
        "orders_total_sum": "total",
        "order_processing_fee": f"total * {terms.processing_fee:f}",
        "courier_order_sum": "commission",
        "courier_tips_sum": "tips",
        "courier_reward_sum": f"commission + tips * {terms.tip_share:f}",
    }
    rules = [
        Rule(
            "bad_year",
            f"settlement_year not between {terms.first_year} and {terms.last_year}",
        ),
        Rule(
            "negative_amount",
            " or ".join(f"round({x}, 2) < 0" for x in amount_exprs.values()),
        ),
        _overflow_rule(amount_exprs),
    ]
    payouts = (
        monthly_totals.join(
            dm_couriers.selectExpr("courier_id", "courier_name"), "courier_id"
        )
        .selectExpr("*", f"{commission} as commission")
        .selectExpr(
            "*",
            "cast(cast(rate_sum as decimal(20,0)) / orders_count as decimal(4,2)) as rate_avg",
            *_round_to_cents(amount_exprs),
        )
    )
    return check(payouts, rules)


@dataclass(frozen=True)
class Mart:
    """A mart's target table, payee dimension, grouping keys, build function and input table."""

    table: Table
    payees: Table
    period: tuple[str, ...]
    build: Callable[[DataFrame, DataFrame, PayoutTerms], DataFrame]
    totals: Table = ORDER_TOTALS


SETTLEMENT = Mart(
    DM_SETTLEMENT_REPORT, DM_RESTAURANTS, SETTLEMENT_PERIOD, settlement_report
)
LEDGER = Mart(DM_COURIER_LEDGER, DM_COURIERS, LEDGER_PERIOD, courier_ledger)
LEDGER_PER_ORDER = Mart(
    DM_COURIER_LEDGER_PER_ORDER, DM_COURIERS, LEDGER_PERIOD, courier_ledger_per_order
)
MARTS = (SETTLEMENT, LEDGER, LEDGER_PER_ORDER)
