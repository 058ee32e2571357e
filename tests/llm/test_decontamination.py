"""Tests for phrase and proximity search in the positional index, against a brute-force scan."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_rows, prose, words
from tests.support.compare import assert_rows
from tests.support.frames import create_df
from tiffin.llm.decontamination import PositionalIndex, measure_contamination
from tiffin.llm.postings import Phrases, Segment


def find_expected_matches(text, item, ngram_size, slop):
    """Yield (start, stop, gap) for each match of an n-gram from ``item`` in ``text``."""
    text, item = words(text), words(item)
    ngrams = {
        tuple(item[pos : pos + ngram_size])
        for pos in range(max(len(item) - ngram_size, 0) + 1)
    } - {()}
    for ngram in ngrams:
        for start in (pos for pos, word in enumerate(text) if word == ngram[0]):
            lookahead = iter(
                enumerate(text[start : start + len(ngram) + slop], start + 1)
            )
            stops = [
                next((pos for pos, token in lookahead if token == word), None)
                for word in ngram
            ]
            if None not in stops:
                yield start, stops[-1], stops[-1] - start - len(ngram)


TEXTS = st.lists(
    st.lists(st.sampled_from("abc"), max_size=14).map(" ".join), max_size=4
)


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, st.integers(1, 4), st.integers(0, 3))
def test_segment_search_matches_brute_force_scan(texts, items, ngram_size, slop):
    segment = Segment.of(pa.array(texts, pa.binary()))
    batches = segment.search(Phrases.of(pa.array(items, pa.binary()), ngram_size), slop)
    expected = [
        (doc_index, item_index, *match)
        for doc_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        for match in find_expected_matches(text, item, ngram_size, slop)
    ]
    assert_rows([match for batch in batches for match in zip(*batch)], expected)


def test_hits_and_items_are_counted_once(spark, tmp_path):
    rng = random.Random(4)
    first_text = prose(rng, 30)
    second_words = prose(rng, 25).split()
    items = [
        (9, first_text),
        (10, first_text),
        (2, " ".join(second_words)),
        (2, "one"),
        (None, "be TO be"),
    ]
    items += [(3, None), (4, "?!"), (9, first_text)]
    rows = [
        (1, f"{prose(rng, 50)} {first_text.upper()} {prose(rng, 5)} {first_text}"),
        (2, " ".join(second_words[:9])),
        (3, ",\n".join(second_words[9:21])),
        (4, " ".join([*second_words[:5], "inserted", *second_words[5:10]])),
        *make_edge_case_rows(),
    ]
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=500
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    benchmark_df = create_df(spark, "item_id bigint, text string", items)

    expected = []
    for doc_id, text in rows:
        matches = [
            (str(item_id or ""), *match)
            for item_id, item in items
            for match in find_expected_matches(text, item, 10, 2)
        ]
        hit_positions = {
            pos
            for _, start, stop, gap in matches
            if not gap
            for pos in range(start, stop)
        }
        exact_ids = {item_id for item_id, *_, gap in matches if not gap}
        near_ids = {item_id for item_id, *_ in matches} - exact_ids
        expected.append(
            (
                doc_id,
                len(words(text)),
                len(hit_positions),
                str(sorted(exact_ids)),
                str(sorted(near_ids)),
            )
        )
    actual = measure_contamination(index, benchmark_df).collect()
    assert_rows([(*row[:3], str(row[3]), str(row[4])) for row in actual], expected)
    assert (4, 11, 0, "[]", "['2']") in expected
    assert_rows(index.search(benchmark_df, query_bytes=200), index.search(benchmark_df))
