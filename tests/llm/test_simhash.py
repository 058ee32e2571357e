"""Tests for SimHash fingerprints and connected components, against an all-pairs comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import documents, to_lowercase_bytes, make_edge_case_rows, prose
from tests.support.compare import assert_rows
from tests.support.frames import create_df
from tiffin.llm.simhash import find_hamming_components, find_near_duplicates


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = to_lowercase_bytes(text).split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    majority_bits = [
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    ]
    return signed(int("".join(majority_bits) or "0", 2))


def compute_expected_roots(fingerprints, max_distance):
    roots = {}
    for root in sorted(fingerprints):
        frontier = [root]
        for value in frontier:
            if value not in roots:
                roots[value] = root
                frontier += [
                    v
                    for v in fingerprints
                    if ((v ^ value) % 2**64).bit_count() <= max_distance
                ]
    return roots


def test_near_duplicates_are_grouped_transitively(spark):
    rng = random.Random(5)
    originals = [prose(rng, 400) for _ in range(4)]
    texts = [
        f"{rng.choice(originals)} {prose(rng, rng.randint(1, 6))}" for _ in range(80)
    ]
    rows = [
        *enumerate([*texts, "two words", "Two\r\n WORDS ", "a b c d"]),
        *make_edge_case_rows(),
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    roots = compute_expected_roots({value for _, value in fingerprints}, 2)
    assert len(set(roots.values())) < len(roots) - 10

    def get_component_id(value):
        return min(
            {n for n, other in fingerprints if roots[other] == roots[value]} - {None},
            default=None,
        )

    actual_df = find_near_duplicates(documents(spark, rows)).drop("row_key")
    assert_rows(
        actual_df,
        [
            (n, value, get_component_id(value), roots[value])
            for n, value in fingerprints
        ],
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 64), (1, 2), (2, 999), (2, 2), (3, 3)]
)
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    random_walk = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        random_walk.append(
            rng.choice(random_walk) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, random_walk))
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    expected = [
        pair
        for pair in compute_expected_roots(fingerprints, distance).items()
        if pair[0] != pair[1]
    ]
    assert_rows(
        find_hamming_components(fingerprints_df, distance, bucket_size), expected
    )
