"""Test parsing of timestamps, numbers and JSON. The malformed inputs are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from tests.support import values
from tests.support.frames import evaluate, create_df
from tests.support.world import make_object_id
from tiffin.functions.exact_json import (
    ARRAY,
    JsonCodec,
    canonicalize_json,
    is_valid_json,
)
from tiffin.functions.keys import derive_partition_month, surrogate_id
from tiffin.functions.numbers import parse_integer, parse_money
from tiffin.functions.times import parse_timestamp, seconds_between, time_of_day
from tiffin.operators.parsing import unnest, with_payload


def field(spark, data_type, expression, json_literals):
    documents = [f'{{"x": {literal}}}' for literal in json_literals]
    return evaluate(
        spark,
        expression,
        documents,
        lambda df: with_payload(df, "text", f"struct<x {data_type}>"),
    )


def test_parse_timestamp_rejects_invalid_values_and_drops_offsets(spark):
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-02T03:04:05.6Z": datetime(2024, 1, 2, 3, 4, 5, 600000),
        "1999-01-02 03:04:05.000007-11:30": datetime(1999, 1, 2, 3, 4, 5, 7),
        "2023-02-29 00:00:00": None,
        "2024-01-02 24:00:00": None,
        "2024-01-02 03:04:60": None,
        "2024-01-02 03:04:05.1234567": None,
        "2024-01-02 03:04:05+03": None,
        "2024-01-02 03:04:05\n": None,
        "0000-01-02 03:04:05": None,
        "2024-01-02": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, parse_timestamp("text"), cases) == list(cases.values())


def test_timestamps_ignore_dst_gap_in_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    parsed_ts = parse_timestamp("text")
    midnight = "timestamp_ntz'2024-03-31'"
    expression = (
        f"struct({time_of_day(parsed_ts)}, {seconds_between(midnight, parsed_ts)})"
    )
    assert evaluate(
        spark, expression, ["2024-03-31 02:30:00", "2024-03-31 04:00:00.25"]
    ) == [
        ("02:30:00.000000", 9000),
        ("04:00:00.250000", Decimal("14400.25")),
    ]


def test_parse_money_is_exact_and_rounds_half_away_from_zero(spark):
    cases = {
        "99999999999999.99999": "99999999999999.99999",
        '"370.00"': "370",
        "0.000005": "0.00001",
        "-0.000005": "-0.00001",
        "0.0000049999999999999999999": "0",
        "1e7": "10000000",
        "1.234567890123456789e13": "12345678901234.56789",
        "99999999999999.999995": None,
        '"1,5"': None,
        '" 5"': None,
        '"NaN"': None,
        "1e400": None,
        "true": None,
        "[5]": None,
        "null": None,
    }
    expected = [amount and Decimal(amount) for amount in cases.values()]
    assert field(spark, "string", parse_money("payload.x"), cases) == expected


def test_parse_integer_accepts_only_integer_literals_in_range(spark):
    cases = {"3": 3, '"+03"': 3, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(["2147483648", "1.5", "2.0", "1e2", '"two"', '"3 "'])
    cases |= dict.fromkeys(["true", "null", "{}"])
    assert field(spark, "string", parse_integer("payload.x"), cases) == list(
        cases.values()
    )


def test_string_field_decodes_strings_and_serializes_other_values(spark):
    cases = {
        r'"\u0418 \"x\""': 'И "x"',
        '""': "",
        "7": "7",
        "[1, true]": "[1,true]",
        "null": None,
    }
    cases |= {"1.50": "1.50", "1e2": "1e2"}
    cases['"first", "X": "other", "x": "last"'] = "last"
    assert field(spark, "string", "payload.x", cases) == list(cases.values())


def test_is_valid_json_requires_exactly_one_standard_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "[]",
        "7",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "{} // note",
        "\ufeff{}",
    ]
    assert evaluate(spark, is_valid_json("text"), valid + invalid) == [True] * 3 + [
        False
    ] * len(invalid)
    assert evaluate(
        spark, is_valid_json("text", ARRAY), ["[ ]", "{}", "[1", "[1]]"]
    ) == [1, 0, 0, 0]


def test_unnest_preserves_positions_of_non_struct_elements(spark):
    rows = [
        ('{"a": [5, {"b": "x"}, null]}',),
        ('{"a": {"b": "x"}}',),
        ('{"a": []}',),
        ("{",),
    ]
    schema = "struct<a array<struct<b string>>>"
    parsed_df = with_payload(create_df(spark, "text string", rows), "text", schema)
    assert unnest(parsed_df.selectExpr("payload.a"), "a").collect() == [
        (1, None),
        (2, "x"),
        (3, None),
    ]


def test_extended_json_is_unwrapped_regardless_of_formatting(spark):
    documents = [
        '{"a":{"$oid":"x"},"b":[{"$date":"2024-01-02T03:04:05.678+03:00"}]}',
        '{"a": {\n "\\u0024o\\u0069d" : "q\\"$1\\\\" }, "b": {"$oid": "1", "$oid": "2"}}',
        '{"a": {"$oid": 5}, "b": {"$oid": "x", "c": 1}, "d": {"$date": "soon"}}',
        json.dumps({"a": '{"$oid":"inside a string"}', "b": {"$oid": "\\" * 20000}}),
    ]
    expected = [
        values.unwrap_extended_json(json.loads(document)) for document in documents
    ]
    assert (
        list(map(json.loads, evaluate(spark, canonicalize_json("text"), documents)))
        == expected
    )


def test_canonical_json_is_byte_exact(spark):
    document = r"""{"😀":1, "\uffff":[1.50,1E2,-0,1e400,0.1,12345678901234567890123], "NaN":"NaN",
        "b":{"z":null,"a":"\u001F\n\/\u0418\ud83d"}, "a":{"$date":"2024-01-02T03:04:05.999Z"}}"""
    expected = (
        r'{"NaN": "NaN", "a": "2024-01-02 03:04:05", "b": {"a": "\u001f\n/И\ud83d", "z": null}, '
        '"\uffff": [1.50, 1E2, -0, 1e400, 0.1, 12345678901234567890123], "😀": 1}'
    )
    df = create_df(spark, "text string", [(document,), (expected,), (None,)])
    assert df.select(canonicalize_json("text")).collect() == [
        (expected,),
        (expected,),
        (None,),
    ]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text(),
    lambda children: st.lists(children)
    | st.dictionaries(st.text(max_size=3), children),
)


@given(JSON_VALUES, st.booleans(), st.sampled_from([None, 2]))
def test_canonical_json_ignores_formatting_and_is_idempotent(
    value, ensure_ascii, indent
):
    codec = JsonCodec(separators=(", ", ": "))
    serialized = json.dumps({"x": value}, ensure_ascii=ensure_ascii, indent=indent)
    canonical = codec.read(serialized.encode(), codec.write)
    assert canonical.decode() == json.dumps(
        {"x": value}, sort_keys=True, ensure_ascii=False
    )
    assert codec.read(canonical, codec.write) == canonical


def test_deeply_nested_json_is_parsed_and_validated():
    codec = JsonCodec()
    prefix = b'{"a":[' * 30_000
    suffix = b"]}" * 30_000
    assert (
        codec.read(prefix + b'1.0,"NaN]"' + suffix, codec.write).count(b'[1.0,"NaN]"]')
        == 1
    )
    for invalid_fragment in b"NaN", b"1,", b"]", b"[", b'"':
        assert codec.read(prefix + invalid_fragment + suffix, codec.write) is None


def test_partition_month_is_derived_from_object_id_timestamp(spark):
    cases = {
        make_object_id("2024-01-31 23:59:59"): "2024-01",
        make_object_id("2024-02-01"): "2024-02",
    }
    fallback_ids = [
        make_object_id("1999-01-01"),
        f"{make_object_id('2024-02-01')}0",
        "",
        None,
    ]
    cases |= dict.fromkeys(fallback_ids, "other")
    assert evaluate(spark, derive_partition_month("text", "string"), cases) == list(
        cases.values()
    )


def test_surrogate_ids_distinguish_similar_composite_keys(spark):
    keys = [
        ("ab", "c"),
        ("a", "bc"),
        ("", "abc"),
        ("1:a", ""),
        ("ab", "c"),
        ("ab", None),
    ]
    ids = create_df(spark, "a string, b string", keys).selectExpr(
        f"hex({surrogate_id(['a', 'b'])})"
    )
    first_id, *other_ids, duplicate_key_id, null_key_id = (
        row[0] for row in ids.collect()
    )
    assert len({first_id, *other_ids}) == 4
    assert (duplicate_key_id, null_key_id) == (first_id, None)
