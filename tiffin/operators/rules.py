"""Row-level validation rules and the validation result attached to each row before loading."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

LOADED = "loaded"
QUARANTINED = "quarantined"
PENDING = "pending"

VALIDATION_COLUMNS = ("outcome", "failed_rules")
IS_LOADED = f"outcome = '{LOADED}'"
IS_NOT_LOADED = f"outcome != '{LOADED}'"


@dataclass(frozen=True)
class Rule:
    """A validation rule that a row fails when ``broken_when`` is true. Null counts as false.

    ``waits`` marks failures that late-arriving data can resolve, such as a missing parent row.
    Rows that fail such a rule are pending instead of quarantined.
    """

    name: str
    broken_when: str
    waits: bool = False


class RejectedBatch(ValueError):
    """Raised when a strict load finds invalid rows. Nothing is written."""

    def __init__(self, table: str, bad_rows: int, broken: Mapping[str, int]) -> None:
        summary = ", ".join(
            f"{rule} ({row_count})" for rule, row_count in sorted(broken.items())
        )
        super().__init__(f"{table}: {bad_rows} rows break the rules: {summary}")
        self.bad_rows = bad_rows
        self.broken = dict(broken)


def _any_rule_failed(rules: Iterable[Rule]) -> str:
    return " or ".join(f"({rule.broken_when})" for rule in rules) or "false"


def check(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Validate each row, adding ``outcome`` and a comma-separated list of ``failed_rules``."""
    failed_rule_args = "".join(
        f", if({rule.broken_when}, '{rule.name}', null)" for rule in rules
    )
    return df.selectExpr(
        "*",
        f"""case when {_any_rule_failed(rule for rule in rules if rule.waits)} then '{PENDING}'
                 when {_any_rule_failed(rule for rule in rules if not rule.waits)} then '{QUARANTINED}'
                 else '{LOADED}' end as outcome""",
        f"concat_ws(','{failed_rule_args}) as failed_rules",
    )


def has_failed_rule(rule_name: str) -> str:
    """Return a SQL predicate matching validated rows that failed the named rule."""
    return f"(find_in_set('{rule_name}', failed_rules) > 0)"


def has_validation_result(df: DataFrame) -> bool:
    """Return whether the DataFrame has the validation columns added by ``check``."""
    return set(VALIDATION_COLUMNS) <= set(df.columns)


def with_validation_result(df: DataFrame) -> DataFrame:
    """Mark all rows as valid, unless they already have a validation result."""
    return df if has_validation_result(df) else check(df, [])


def append_rejects(df: DataFrame, **rejects: DataFrame) -> DataFrame:
    """Append quarantined rows, keyed by the rule they failed. Missing columns are filled with null."""
    quarantined_dfs = [
        check(rejected_df, [Rule(name, "true")])
        for name, rejected_df in rejects.items()
    ]
    return reduce(
        lambda acc, next_df: acc.unionByName(next_df, allowMissingColumns=True),
        quarantined_dfs,
        with_validation_result(df),
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that pass all rules, without the validation columns."""
    return (
        df.filter(IS_LOADED).drop(*VALIDATION_COLUMNS)
        if has_validation_result(df)
        else df
    )


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``rule_name``, ``checked_rows`` and ``failed_rows`` for each rule, in a single pass."""
    count_exprs = ", ".join(
        f"'{rule.name}', count_if({rule.broken_when})" for rule in rules
    )
    return (
        df.selectExpr("count(*) as checked_rows", f"map({count_exprs}) as counts")
        .selectExpr("checked_rows", "explode(counts) as (rule_name, failed_rows)")
        .selectExpr("rule_name", "checked_rows", "failed_rows")
    )


def require_no_rejects(validated_df: DataFrame, table: str) -> None:
    """Raise ``RejectedBatch`` if any row would be quarantined."""
    failure_counts_df = (
        validated_df.filter(f"outcome = '{QUARANTINED}'")
        .groupBy("failed_rules")
        .count()
    )
    rejected_count, counts_by_rule = 0, {}
    for failed_rules, row_count in failure_counts_df.collect():
        rejected_count += row_count
        for name in failed_rules.split(","):
            counts_by_rule[name] = counts_by_rule.get(name, 0) + row_count
    if rejected_count:
        raise RejectedBatch(table, rejected_count, counts_by_rule)
