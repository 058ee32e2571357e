"""Tests for the generic operators, checked against brute-force results where available."""

import random
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support.compare import assert_rows
from tests.support.frames import create_df
from tiffin.operators import lookups
from tiffin.operators.batches import (
    find_batch_end,
    assign_batch_numbers,
    filter_after_cursor,
)
from tiffin.operators.components import connected_components
from tiffin.operators.groups import with_group_aggregate
from tiffin.operators.lookups import (
    SomeKeys,
    flag_missing,
    find_orphan_keys,
    find_duplicate_keys,
)
from tiffin.operators.ordered import with_prior_max, with_row_number, with_running_total
from tiffin.operators.rules import (
    RejectedBatch,
    Rule,
    check,
    count_violations,
    require_no_rejects,
)
from tiffin.operators.versions import diff_snapshots, latest_per_key
from tiffin.runtime.scratch import Scratch

RULES = [
    Rule("negative", "n < 0"),
    Rule("odd", "n % 2 != 0"),
    Rule("large", "n > 9", waits=True),
]


def test_latest_per_key_keeps_highest_version_and_ranks_nulls_last(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, "a"),
        ("a", 2, "b"),
        ("a", None, "z"),
        *[("b", 1, "x")] * 2,
    ]
    latest_df = latest_per_key(
        create_df(spark, "k string, v int, t string", rows), ["k"], ["v", "t"]
    )
    assert_rows(latest_df, [("a", 2, "b"), ("b", 1, "x")])


def test_snapshot_diff_is_null_safe(spark):
    before_df = create_df(spark, "k int, v int", [(1, None), (2, None), (3, 3)])
    after_df = create_df(spark, "k int, v int", [(1, None), (2, 2), (4, None)])
    changes_df = diff_snapshots(before_df, after_df, ["k"]).select("k", "change")
    assert_rows(
        changes_df, [(1, "unchanged"), (2, "updated"), (3, "deleted"), (4, "inserted")]
    )


def test_validation_lists_all_failed_rules_and_pending_takes_precedence(spark):
    validated_df = check(
        create_df(spark, "n int", [(2,), (None,), (-1,), (-2,), (11,)]), RULES
    )
    assert validated_df.collect() == [
        (2, "loaded", ""),
        (None, "loaded", ""),
        (-1, "quarantined", "negative,odd"),
        (-2, "quarantined", "negative"),
        (11, "pending", "odd,large"),
    ]
    expected_counts = [("negative", 5, 2), ("odd", 5, 2), ("large", 5, 1)]
    assert_rows(count_violations(validated_df, RULES), expected_counts)
    assert_rows(
        count_violations(validated_df.limit(0), RULES[:1]), [("negative", 0, 0)]
    )
    with pytest.raises(RejectedBatch, match=r"2 rows .* negative \(2\), odd \(1\)"):
        require_no_rejects(validated_df, "numbers")


def test_keys_match_exactly_and_nulls_never_match(spark):
    child_df = create_df(
        spark, "k string", [("a",), ("A",), ("A",), ("a ",), ("",), (None,), (None,)]
    )
    parent_df = create_df(spark, "id string", [("a",), ("",), (None,)])
    matched_df = (
        flag_missing(child_df, "k", parent_df, "missing")
        .filter("not missing")
        .select("k")
    )
    assert_rows(matched_df, [("a",), ("",)])
    assert_rows(find_orphan_keys(child_df, parent_df), [("A", 2), ("a ", 1)])
    assert_rows(find_duplicate_keys(child_df, ["k"]), [("A", 2)])


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_key_filter_is_exact_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    expected = [("",), ("it's \\",), ("😀",)]
    df = create_df(spark, "k string", [*expected, ("between",), (None,)])
    keys_df = create_df(spark, "key string", [*expected, *expected, (None,)])
    assert_rows(SomeKeys(keys_df).pick(df, "k"), expected)
    assert_rows(SomeKeys(keys_df.filter("key is null")).pick(df, "k"), [])


@pytest.mark.usefixtures("many_partitions")
def test_group_aggregate_is_added_to_every_row_of_skewed_group(spark):
    rows = [(0 if n % 3 else n, n) for n in range(300)]
    totals_df = with_group_aggregate(
        create_df(spark, "k int, n int", rows), ["k"], "sum", "n", "total", ["n"]
    )
    assert_rows(totals_df, [(k, n, sum(m for j, m in rows if j == k)) for k, n in rows])


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_continue_across_range_partitions(spark):
    rng = random.Random(0)
    numbers = [None if 40 < i < 140 else rng.randrange(i + 1) for i in range(200)]
    df = create_df(spark, "place int, n int", rng.sample(list(enumerate(numbers)), 200))
    prior_maxima = [max(set(numbers[:i]) - {None}, default=None) for i in range(200)]
    assert_rows(
        with_prior_max(df, ["place"], "n", "high"),
        zip(range(200), numbers, prior_maxima),
    )
    totals_df = with_running_total(df, ["place"], "place", "total")
    assert_rows(totals_df, zip(range(200), numbers, accumulate(range(200))))
    assert_rows(
        with_row_number(df, ["place"], "no"), zip(range(200), numbers, range(1, 201))
    )
    assert_rows(with_row_number(df.limit(0), ["place"], "no"), [])


def test_batch_ends_at_cursor_value_that_reaches_row_limit(spark):
    df = create_df(spark, "n bigint", [(1,), (5,), (5,), (5,), (8,), (None,)])
    batch_ends = [
        find_batch_end(filter_after_cursor(df, "n", cursor), "n", cap=2)
        for cursor in (-1, 5, 8)
    ]
    assert batch_ends == [5, 8, None]
    with pytest.raises(ValueError, match="at least one row"):
        find_batch_end(df, "n", 0)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("cap", "size"), [(1, 150), (3, 900), (7, 2000), (5000, 100), (4, 0)]
)
def test_batch_numbers_match_sequential_batching(spark, cap, size):
    rng = random.Random(cap)
    remaining = sorted(
        rng.choice([size // 2, *rng.choices(range(size), k=2)]) for _ in range(size)
    )
    df = create_df(spark, "n int", [(n,) for n in remaining])
    expected, batch_no = [], 0
    while remaining:
        batch_end, batch_no = remaining[:cap][-1], batch_no + 1
        expected += [(n, batch_no) for n in remaining if n <= batch_end]
        remaining = [n for n in remaining if n > batch_end]
    assert_rows(assign_batch_numbers(df, "n", cap), expected)


def test_assign_batch_numbers_cleans_up_intermediate_tables(spark):
    scratch_parent = Path(urlparse(Scratch(spark).root).path).parent
    markers_before = set(scratch_parent.glob("*/*/_SUCCESS"))
    numbered_df = assign_batch_numbers(
        create_df(spark, "n int", zip(range(40))), "n", 1
    )
    assert len(set(scratch_parent.glob("*/*/_SUCCESS")) - markers_before) == 1
    assert numbered_df.count() == 40


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(400, 600)), (7000, 7000)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(connected_components(create_df(spark, "a int, b int", edges)), expected)
    assert_rows(connected_components(create_df(spark, "a int, b int", [])), [])
