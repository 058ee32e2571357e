"""Tests for template automata and license scanning. Copyright holder names are fictional."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_rows, words
from tests.support.compare import assert_rows
from tiffin.llm.licenses import scan_licenses
from tiffin.llm.templates import TEXT_END, UNKNOWN, Automaton

REGEX_BY_TEMPLATE = {
    "a b a": "aba",
    "a [b c] a": "a(bc)?a",
    "[a] b <x:2> c": "a?b.{0,2}c",
    "(a|b [c|a a]) <x:1> <y:2> a [b]": "(a|b(c|aa)?).{0,3}ab?",
    "a a | c <x:3> c": "aa|c.{0,3}c",
}
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. *
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY KALO AND SONS ``AS IS''"""
NO_ENDORSEMENT = """(c) Neither the name of Kalo nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


@settings(deadline=None)
@given(st.sampled_from(sorted(REGEX_BY_TEMPLATE)), st.text("abcx\n", max_size=20))
def test_automaton_matches_equivalent_regex(template, text):
    vocabulary = {}
    automaton = Automaton(template, vocabulary)
    vocabulary[b"\n"] = TEXT_END
    token_ids = np.array(
        [vocabulary.get(char.encode(), UNKNOWN) for char in text + "\n"]
    )
    expected = {
        stop: start
        for stop in range(len(text) + 1)
        for start in reversed(range(stop))
        if re.fullmatch(REGEX_BY_TEMPLATE[template], text[start:stop])
    }
    starts, stops = automaton.matches(token_ids, np.flatnonzero(token_ids >= 0))
    assert sorted(zip(stops, starts)) == sorted(expected.items())


@pytest.mark.parametrize("template", ["", "[a]", "<x:2> a", "a [b", "a )", "a <x>"])
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton(template, {})


def test_license_statements_require_all_mandatory_words(spark):
    cases = {
        BSD.format(""): ("bsd-2-clause", 1),
        BSD.format(NO_ENDORSEMENT): ("bsd-3-clause", 1),
        BSD.format("").replace("are\npermitted", "are not permitted"): ("", 0),
        "Licensed under the Apache License, Version 2.0.": ("apache-2.0", 1),
        "It is licensed under the GNU General Public License, version 3.": (
            "gpl-3.0",
            1,
        ),
        "Released under MIT licence; CC BY-NC 4.0": ("mit,cc-by-nc", 1),
        "Copyright 2020 Kalo. All rights reserved.": ("all-rights-reserved", 1),
        "Is the MIT license any good?": ("", 0.5),
        "Released under the MIT": ("", 0),
        "license to permit licenses": ("", 0),
    }
    scanned_df = scan_licenses(documents(spark, enumerate(cases)))
    actual_df = scanned_df.selectExpr(
        "doc_id", "array_join(statements.label, ',')", "score"
    )
    assert_rows(
        actual_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_mention_offsets_in_edge_case_and_long_texts(spark):
    rows = make_edge_case_rows() + [
        (n, f"{text or ''} MIT\n-license mit license")
        for n, text in make_edge_case_rows()
    ]
    expected = [
        (n, n_words, f"{n_words - 4},{n_words - 2}" if "MIT" in (text or "") else "")
        for n, text in rows
        for n_words in [len(words(text))]
    ]
    scanned_df = scan_licenses(documents(spark, rows), statements={})
    starts_expr = "array_join(mentions.start, ',')"
    assert_rows(scanned_df.selectExpr("doc_id", "n_words", starts_expr), expected)
