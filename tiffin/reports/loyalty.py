"""Reports on bonus points, loyalty ranks and linked user accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.catalog import (
    STG_BONUS_EVENTS,
    STG_BONUS_USERS,
    STG_ORDERS,
    STG_RANKS,
    STG_USERS,
)
from tiffin.operators.components import connected_components
from tiffin.operators.groups import summarize, with_group_aggregate
from tiffin.operators.lookups import splittable
from tiffin.operators.ordered import with_prior_max
from tiffin.plans import records
from tiffin.plans.detail import IS_CLOSED
from tiffin.plans.views import View
from tiffin.runtime.scratch import keep

_POINTS_TYPE = "decimal(29,5)"


def bonus_payment_lines(view: View) -> DataFrame:
    """Return all product payments, with ``is_current`` marking the latest for each order line."""
    payments = keep(view.table(STG_BONUS_EVENTS))
    # Join back on the payment's unique key to avoid skew from order lines with many corrections.
    payment_key = ["event_id", "position"]
    current = records.current_payments(payments).selectExpr(
        *payment_key, "true as counts"
    )
    return payments.join(current, payment_key, "left").selectExpr(
        "* except (counts)", "counts is not null as is_current"
    )


def bonus_daily_balance(view: View) -> DataFrame:
    """Compute points earned, points spent and the closing balance per account and day.

    A duplicate or corrected payment is counted once, on the date of its latest event.
    """
    payments = records.current_payments(view.table(STG_BONUS_EVENTS))
    daily_totals = summarize(
        payments.filter("account_id is not null"),
        ["account_id", "date(event_ts) as event_date"],
        "coalesce(sum(bonus_grant), 0) as granted",
        "coalesce(sum(bonus_payment), 0) as spent",
    )
    # Pre-aggregation limits each window partition to one row per day, even for high-volume accounts.
    balance_expr = (
        "sum(granted - spent) over (partition by account_id order by event_date)"
    )
    return daily_totals.selectExpr(
        "*", f"cast({balance_expr} as {_POINTS_TYPE}) as balance"
    )


def user_bonus_ranks(view: View) -> DataFrame:
    """Return each account's total spend on closed orders and the highest rank it qualifies for.

    This is an as-of join on amount: ranks and accounts are sorted together, and each account takes
    the nearest preceding rank. It avoids a cross join and needs no limit on the number of ranks.
    """
    lines = records.order_lines(view.table(STG_ORDERS).filter(IS_CLOSED))
    spending = summarize(lines, ["user_id as order_user_id"], "sum(total_sum) as spent")
    accounts = (
        view.table(STG_BONUS_USERS)
        .join(splittable(spending), "order_user_id", "left")
        .selectExpr(
            "id", "order_user_id", "coalesce(spent, 0) as amount", "true as is_account"
        )
    )
    ranks = view.table(STG_RANKS).selectExpr(
        "id",
        "min_payment_threshold as amount",
        "false as is_account",
        "struct(min_payment_threshold, id, name, bonus_percent) as rank",
    )
    accounts_and_ranks = keep(accounts.unionByName(ranks, allowMissingColumns=True))
    ranked = with_prior_max(
        accounts_and_ranks, ["amount", "is_account", "id"], "rank", "earned"
    )
    return ranked.filter("is_account").selectExpr(
        "id as account_id",
        "order_user_id",
        "amount as spent",
        "earned.id as rank_id",
        "earned.name as rank_name",
        "earned.bonus_percent as bonus_percent",
    )


def linked_user_accounts(view: View) -> DataFrame:
    """Assign each user to a group of users linked transitively by shared logins or devices."""
    users = keep(view.table(STG_USERS).drop("user_name"))
    identifiers = users.selectExpr(
        "user_id", "stack(2, 'login', user_login, 'device', device_id) as (kind, trait)"
    ).filter("trait != ''")
    # Link users that share an identifier to their minimum user_id, which needs only one edge each.
    edges = with_group_aggregate(
        identifiers, ["kind", "trait"], "min", "user_id", "holder", ["user_id"]
    )
    roots = connected_components(edges.selectExpr("user_id", "holder")).toDF(
        "user_id", "root"
    )
    members = users.join(roots, "user_id", "left").selectExpr(
        "user_id", "coalesce(root, user_id) as group_id"
    )
    group_sizes = summarize(roots, ["root as group_id"], "count(*) + 1 as group_size")
    return members.join(splittable(group_sizes), "group_id", "left").selectExpr(
        "user_id", "group_id", "coalesce(group_size, 1) as group_size"
    )
