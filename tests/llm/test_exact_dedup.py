"""Tests for binary fuse filters, snapshots and exact duplicate groups."""

import random
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, to_lowercase_bytes, make_edge_case_rows, prose
from tests.support.compare import assert_rows
from tiffin.llm.exact_dedup import (
    Batch,
    Snapshot,
    find_exact_duplicates,
    split_by_id_range,
)
from tiffin.llm.fuse import FuseFilter
from tiffin.runtime.scratch import Scratch


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).permutation(size + 100_000), [size]
    )
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() < 1.3 / 256
    assert size < 1000 or len(fuse_filter.cells) < 1.2 * size


@pytest.mark.parametrize("arrivals", [1, 3])
def test_duplicate_groups_are_independent_of_batch_count(spark, arrivals):
    rng = random.Random(1)
    texts = [prose(rng, 5) for _ in range(30)] + ["hot", "HOT", "hot ", "é", "É"] * 8
    rows = [*enumerate(rng.choices(texts, k=150)), *make_edge_case_rows()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[to_lowercase_bytes(text)].append(doc_id)
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text).hexdigest())
        for text, ids in groups.items()
        for keep_id in [max(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]
    actual_df = find_exact_duplicates(
        split_by_id_range(documents(spark, rows), arrivals)
    )
    assert_rows(actual_df.drop("row_key"), expected)


def test_reopened_snapshot_filters_out_unseen_texts(spark, tmp_path):
    existing_docs = documents(spark, [(n, f"text {n}") for n in range(500)])
    scratch = Scratch(spark)
    Snapshot.seal(Batch.of(existing_docs, scratch), str(tmp_path), keys_per_filter=100)
    snapshot = Snapshot.open(existing_docs, str(tmp_path))
    new_batch = Batch.of(
        documents(spark, [(n, f"TEXT {n}") for n in range(497, 1000)]), scratch
    )
    assert (
        snapshot.filters.count() == 5 and 3 <= snapshot.screen(new_batch).count() < 15
    )
    assert_rows(
        snapshot.find(new_batch, scratch).select("known_id"), [(497,), (498,), (499,)]
    )


def test_bucket_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    def make_colliding_batch(rows):
        batch = Batch.of(documents(spark, rows), Scratch(spark))
        return replace(
            batch, groups=batch.groups.withColumn("bucket", lit(7).cast("bigint"))
        )

    snapshot = Snapshot.seal(make_colliding_batch([(1, "a"), (2, "b")]), str(tmp_path))
    matches_df = snapshot.find(
        make_colliding_batch([(3, "B"), (4, "c")]), Scratch(spark)
    )
    assert_rows(matches_df.select("known_id"), [(2,)])
