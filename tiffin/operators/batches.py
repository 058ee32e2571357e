"""Batching of a backlog by an increasing column. Rows with equal values stay in the same batch."""

from __future__ import annotations

import sys
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.functions.times import to_sql_literal
from tiffin.operators.ordered import with_running_total
from tiffin.runtime.scratch import Scratch, keep

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CursorPosition = datetime | int

BATCHES_PER_BLOCK = 8


def filter_after_cursor(
    df: DataFrame, column: str, cursor: CursorPosition | None
) -> DataFrame:
    """Return rows strictly after the cursor, or all with a non-null ``column`` if it is ``None``."""
    if cursor is None:
        return df.where(f"{column} is not null")
    return df.where(f"{column} > {to_sql_literal(cursor)}")


def filter_up_to(df: DataFrame, column: str, end: CursorPosition | None) -> DataFrame:
    """Return rows at or before ``end``, or no rows if ``end`` is ``None``."""
    return (
        df.limit(0) if end is None else df.where(f"{column} <= {to_sql_literal(end)}")
    )


def find_batch_end(
    backlog_df: DataFrame, column: str, cap: int | None = None
) -> CursorPosition | None:
    """Return the next batch's upper bound: the ``cap``-th smallest value, or the max if fewer remain."""
    values_df = backlog_df.selectExpr(column)
    if cap is not None:
        _require_positive(cap)
        values_df = values_df.orderBy(column).limit(cap)
    return values_df.selectExpr(f"max({column})").first()[0]


def assign_batch_numbers(backlog_df: DataFrame, column: str, cap: int) -> DataFrame:
    """Add the ``batch_no`` each row would get from repeated calls to ``find_batch_end``.

    Each boundary depends on the previous one, but finding them sequentially would scan the backlog
    once per batch. Instead, the distinct values are split into blocks of at most
    ``BATCHES_PER_BLOCK * cap``. A block depends on earlier ones only through its carry, the number
    of rows already in the open batch. Each block's transition is computed for every possible carry,
    and the transitions are combined with a prefix scan.
    """
    _require_positive(cap)
    with Scratch(backlog_df.sparkSession) as scratch:
        return backlog_df.join(
            keep(_map_values_to_batches(backlog_df, column, cap, scratch)), column
        )


def _map_values_to_batches(
    backlog_df: DataFrame, column: str, cap: int, scratch: Scratch
) -> DataFrame:
    counts_df = backlog_df.groupBy(column).agg(expr("count(*) as ties"))
    values_df = scratch.keep(
        with_running_total(
            counts_df, [column], "ties", "rows_through", scratch
        ).selectExpr("*", f"(rows_through - 1) div {cap * BATCHES_PER_BLOCK} as block")
    )

    def compute_transitions(block_pdf: pd.DataFrame) -> pd.DataFrame:
        carries, boundary_counts = _compute_block_transitions(
            _cumulative_row_counts(block_pdf), cap
        )
        return pd.DataFrame(
            {
                "block": block_pdf["block"].iloc[:1],
                "fills": [carries],
                "cuts": [boundary_counts],
            }
        )

    def assign_block_batches(
        block_pdf: pd.DataFrame, state_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("rows_through")
        carry, prior_batches = (
            state_pdf[["fill", "cuts_before"]].iloc[0] if len(state_pdf) else (0, 0)
        )
        cumulative_counts = _cumulative_row_counts(block_pdf)
        boundaries = _find_batch_boundaries(cumulative_counts, cap, carry)
        batch_numbers = (
            prior_batches + 1 + np.searchsorted(boundaries, cumulative_counts)
        )
        return block_pdf[["rows_through"]].assign(batch_no=batch_numbers)

    blocks = values_df.drop(column).groupBy("block")
    transitions_df = blocks.applyInPandas(
        compute_transitions, "block bigint, fills array<int>, cuts array<int>"
    )
    start_states_df = _prefix_scan_blocks(
        scratch.keep(transitions_df), cap, scratch
    ).selectExpr("block + 1 as block", "fills[0] as fill", "cuts[0] as cuts_before")
    batch_numbers_df = blocks.cogroup(start_states_df.groupBy("block")).applyInPandas(
        assign_block_batches, "rows_through bigint, batch_no int"
    )
    return values_df.join(batch_numbers_df, "rows_through").selectExpr(
        column, "batch_no"
    )


def _require_positive(cap: int) -> None:
    if cap < 1:
        raise ValueError(f"a batch must hold at least one row, not {cap}")


def _cumulative_row_counts(block_pdf: pd.DataFrame) -> np.ndarray:
    """Return the block's cumulative row count at each of its values, in ascending order."""
    return block_pdf.sort_values("rows_through")["ties"].to_numpy().cumsum()


def _find_batch_boundaries(
    cumulative_counts: np.ndarray, cap: int, carry: int
) -> list[int]:
    """Return a block's batch end offsets, given ``carry`` rows already in the open batch."""
    boundaries = [-carry]
    while len(cumulative_counts) and boundaries[-1] + cap <= cumulative_counts[-1]:
        boundaries.append(
            cumulative_counts[np.searchsorted(cumulative_counts, boundaries[-1] + cap)]
        )
    return boundaries[1:]


def _compute_block_transitions(
    cumulative_counts: np.ndarray, cap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's outgoing carry and boundary count for each possible incoming carry."""
    last_boundary = -np.arange(cap)
    boundary_counts = np.zeros(cap, dtype=np.int32)
    while (batch_fits := last_boundary + cap <= cumulative_counts[-1]).any():
        last_boundary[batch_fits] = cumulative_counts[
            np.searchsorted(cumulative_counts, last_boundary[batch_fits] + cap)
        ]
        boundary_counts += batch_fits
    return (cumulative_counts[-1] - last_boundary).astype(np.int32), boundary_counts


def _prefix_scan_blocks(
    transitions_df: DataFrame, cap: int, scratch: Scratch
) -> DataFrame:
    """Compose each block's transition with all earlier ones, doubling the stride at each step."""
    max_block = transitions_df.selectExpr("coalesce(max(block), 0)").first()[0]
    # A long run of ties leaves empty blocks, which get the identity transition.
    prefix_df = (
        transitions_df.sparkSession.range(max_block)
        .toDF("block")
        .join(transitions_df, "block", "left")
        .selectExpr(
            "block",
            f"coalesce(fills, sequence(0, {cap - 1})) as fills",
            f"coalesce(cuts, array_repeat(0, {cap})) as cuts",
        )
    )
    stride = 1
    while stride < max_block:
        shifted_df = prefix_df.selectExpr(
            f"block + {stride} as block", "struct(fills, cuts) as earlier"
        )
        prefix_df = scratch.keep(
            prefix_df.join(shifted_df, "block", "left").selectExpr(
                "block",
                "coalesce(transform(earlier.fills, fill -> fills[fill]), fills) as fills",
                """nvl(zip_with(earlier.fills, earlier.cuts, (fill, n) -> n + cuts[fill]), cuts)
                   as cuts""",
            )
        )
        stride *= 2
    return prefix_df
