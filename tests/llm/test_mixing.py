"""Tests for Poisson resampling of sources to target weights."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, make_edge_case_rows, plan
from tests.support.compare import assert_rows
from tiffin.llm.mixing import (
    create_fixed_weights,
    mix_sources,
    compute_sampling_rates,
    compute_temperature_weights,
)

SOURCE_SIZES = {"web": 6000, "books": 2000, None: 500, "spam": 100}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return documents(
        spark, [(n, "x" * (n % 3), source) for n, source in enumerate(sources)]
    )


def test_copy_counts_are_poisson_and_output_is_shuffled(spark, corpus):
    weights = create_fixed_weights(spark, {"web": 3, "books": 6, None: 1, "absent": 5})
    mixed_df = mix_sources(corpus, weights, total=10_000)
    rows = mixed_df.collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"web": 3000, "books": 6000, None: 1000}, rel=0.08
    )
    copy_histogram = Counter(
        Counter(row.doc_id for row in rows if row.source == "books").values()
    )
    for count in range(1, 8):
        expected = 2000 * math.exp(-3) * 3**count / math.factorial(count)
        assert abs(copy_histogram[count] - expected) < 4 * math.sqrt(expected)
    assert len({(row.doc_id, row.copy_no_) for row in rows}) == len(rows)
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.05
    assert not any(
        node in plan(mixed_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_mix_depends_on_seed_but_not_partitioning(corpus):
    def get_mixed_ids(docs, seed):
        mixed_df = mix_sources(docs, compute_temperature_weights(docs), seed=seed)
        return [row.doc_id for row in mixed_df.collect()]

    assert (
        get_mixed_ids(corpus, 1)
        == get_mixed_ids(corpus.repartition(7), 1)
        != get_mixed_ids(corpus, 2)
    )


def test_large_sampling_rate_does_not_underflow_or_get_capped(spark):
    docs = documents(spark, [(1, "x", "rare")])
    mixed_df = mix_sources(docs, compute_temperature_weights(docs), total=50_000)
    count, distinct_count, max_copy_no = mixed_df.selectExpr(
        "count(*)", "count(distinct copy_no_)", "max(copy_no_)"
    ).first()
    assert count == distinct_count == max_copy_no == pytest.approx(50_000, abs=1000)


def test_sampling_rates_support_size_based_targets(spark):
    docs = documents(
        spark, [(1, "aaaa", "long"), (2, "b", "short"), (3, None, "short")]
    )
    equal_weights = create_fixed_weights(spark, {"long": 1, "short": 1})
    assert_rows(
        compute_sampling_rates(docs, equal_weights, 16, length("text")),
        [("long", 2), ("short", 8)],
    )
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, create_fixed_weights(spark, {"long": -1}))


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = documents(spark, make_edge_case_rows())
    mixed_df = mix_sources(
        docs, compute_temperature_weights(docs), total=12 * len(make_edge_case_rows())
    ).drop("copy_no_")
    assert_rows(
        mixed_df.distinct(),
        {(*row, None, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()},
    )
