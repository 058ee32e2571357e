"""Exact JSON parsing for the whole package, implemented as Arrow UDFs.

Spark's built-in parsers cannot produce these results. They reformat numbers, convert some through
floating point, and reject long strings, long numbers and deep nesting. This parser preserves
numeric literals verbatim and has no size or depth limit.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from itertools import chain
from math import nan
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tiffin.functions.times import (
    CLOCK_PATTERN,
    DAY_PATTERN,
    FRACTION_PATTERN,
    ZONE_PATTERN,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OBJECT, ARRAY = dict, list

Converter = Callable[[Any], Any]

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
}
_TIMESTAMP_PATTERN = re.compile(
    f"(?a)({DAY_PATTERN})[ T]({CLOCK_PATTERN})({FRACTION_PATTERN}){ZONE_PATTERN}"
)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = re.compile(rf'{_STRING_PATTERN}?|[][{{}}]|[^][{{}}"]++', re.DOTALL)
_UP_TO_NAN_PATTERN = re.compile(rf'((?:[^"N]++|{_STRING_PATTERN})*+)NaN')
_MAX_DEPTH_PER_PASS = 200


class JsonCodec:
    """JSON encoder and decoder in which ``bytes`` values are already serialized JSON fragments.

    NaN, which is not valid JSON, is the placeholder for a fragment during decoding and encoding.
    """

    def __init__(
        self, unwrap: Converter | None = None, separators: tuple[str, str] = (",", ":")
    ) -> None:
        self._parts: list = []
        self._decode = json.JSONDecoder(
            object_hook=unwrap,
            parse_float=str.encode,
            parse_int=str.encode,
            parse_constant=self._take_part,
        ).decode
        self._encode = json.JSONEncoder(
            sort_keys=True,
            ensure_ascii=False,
            check_circular=False,
            separators=separators,
            default=self._put_part,
        ).encode

    def read(self, text: bytes | None, convert: Converter) -> Any:
        """Parse ``text`` and apply ``convert``; return ``None`` unless it is a single JSON value."""
        try:
            decoded = (text or b"").decode()
            try:
                return convert(self._read_flat([decoded], []))
            except RecursionError:
                return convert(self._read_nested(decoded))
        except ValueError:
            return None

    def write(self, value: Any) -> bytes:
        """Serialize a value to UTF-8 JSON with sorted keys. Lone surrogates stay escaped."""
        self._parts = []
        text = self._encode(value)
        if self._parts:
            segments = text.split("NaN")
            # Fall back to the quote-aware regex only if a JSON string also contains "NaN".
            if len(segments) > len(self._parts) + 1:
                segments = _UP_TO_NAN_PATTERN.findall(f"{text}NaN")
            text = "".join(chain.from_iterable(zip(segments, [*self._parts, ""])))
        return text.encode(errors="backslashreplace")

    def _read_flat(self, tokens: Iterable[str], parts: list) -> Any:
        self._parts = parts[::-1]
        return self._decode("".join(tokens))

    def _read_nested(self, text: str) -> Any:
        """Parse containers iteratively, innermost first, serializing deep subtrees eagerly."""
        stack: list[tuple[list, list]] = [([], [])]
        for token in _TOKEN_PATTERN.findall(text):
            if token in ("[", "{"):
                stack.append(([], []))
            stack[-1][0].append(token)
            if token in ("]", "}") and len(stack) > 1:
                value = self._read_flat(*stack.pop())
                should_encode = len(
                    stack
                ) % _MAX_DEPTH_PER_PASS == 0 and not isinstance(value, str)
                stack[-1][0].append(" NaN ")
                stack[-1][1].append(self.write(value) if should_encode else value)
        if len(stack) > 1:
            raise ValueError("the text is cut short")
        return self._read_flat(*stack[0])

    def _take_part(self, constant: str) -> Any:
        if not self._parts:
            raise ValueError(f"{constant} is not JSON")
        return self._parts.pop()

    def _put_part(self, fragment: bytes) -> float:
        self._parts.append(fragment.decode())
        return nan


def is_valid_json(text: Column | str, kind: type = OBJECT) -> Column:
    """Check whether the text is a single valid JSON object or array, per ``kind``; never null."""
    matches_type = _apply_json_udf(
        text, "boolean", lambda codec: lambda value: type(value) is kind
    )
    return coalesce(matches_type, lit(False))


def canonicalize_json(document: Column | str) -> Column:
    """Return canonical JSON, so that equal documents are byte-identical; null if malformed.

    Extended JSON values are unwrapped, keys are sorted, and numeric literals are preserved.
    """

    def build_serializer(codec: JsonCodec) -> Converter:
        return lambda value: codec.write(value) if type(value) is dict else None

    return _apply_json_udf(
        document,
        "string",
        build_serializer,
        unwrap=_unwrap_extended_json,
        separators=(", ", ": "),
    )


def read_json(text: Column | str, schema: str, extended_json: bool = False) -> Column:
    """Parse JSON text into the struct, map or array ``schema``; null if the text is malformed.

    A missing or mismatched field is null and does not affect other fields. A ``string`` field
    accepts any value, with non-strings serialized as JSON; ``binary`` serializes strings too.
    With ``extended_json``, ``$oid`` and ``$date`` are unwrapped, keeping fractional seconds.
    """
    unwrap = (
        partial(_unwrap_extended_json, keep_fraction=True) if extended_json else None
    )
    return _apply_json_udf(
        text, schema, partial(_build_converter, DataType.fromDDL(schema)), unwrap=unwrap
    )


def get_field_types(text: Column | str) -> Column:
    """Return the ``field_name`` and ``json_type`` of each field in an object; null if malformed."""

    def describe_fields(value: Any) -> list | None:
        if type(value) is not dict:
            return None
        return [
            (_encode_utf8(name), _TYPE_NAMES.get(type(item), "null"))
            for name, item in value.items()
        ]

    return _apply_json_udf(
        text,
        "array<struct<field_name string, json_type string>>",
        lambda _: describe_fields,
    )


def _apply_json_udf(
    text: Column | str,
    schema: str,
    converter_factory: Callable[[JsonCodec], Converter],
    **codec_options: Any,
) -> Column:
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def parse_json_exactly(batch: pa.Array) -> pa.Array:
        codec = JsonCodec(**codec_options)
        convert = converter_factory(codec)
        encoded = batch.cast(pa.large_binary()).to_pylist()
        return pa.array([codec.read(text, convert) for text in encoded], arrow_type)

    return arrow_udf(parse_json_exactly, result_type)(text)


def _build_converter(kind: DataType, codec: JsonCodec) -> Converter:
    """Build a function that converts any parsed JSON value to the given Spark type."""
    if isinstance(kind, StructType):
        fields = [
            (field.name, _build_converter(field.dataType, codec)) for field in kind
        ]
        return lambda value: (
            {name: convert(value.get(name)) for name, convert in fields}
            if type(value) is dict
            else None
        )
    if isinstance(kind, ArrayType):
        convert = _build_converter(kind.elementType, codec)
        return lambda value: list(map(convert, value)) if type(value) is list else None
    if isinstance(kind, MapType):
        convert = _build_converter(kind.valueType, codec)
        return lambda value: (
            {_encode_utf8(key): convert(item) for key, item in value.items()}
            if type(value) is dict
            else None
        )
    if isinstance(kind, StringType):
        return lambda value: (
            _encode_utf8(value)
            if type(value) is str
            else value if value is None or type(value) is bytes else codec.write(value)
        )
    if isinstance(kind, BinaryType):
        return codec.write
    raise TypeError(f"read {kind.simpleString()} as a string and convert it afterwards")


def _encode_utf8(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def _unwrap_extended_json(members: dict, keep_fraction: bool = False) -> dict | str:
    """Unwrap ``{"$oid": id}`` or ``{"$date": time}`` to a string; return other objects as is."""
    if len(members) != 1:
        return members
    if type(value := members.get("$oid")) is str:
        return value
    if type(value := members.get("$date")) is str and (
        match := _TIMESTAMP_PATTERN.fullmatch(value)
    ):
        try:
            datetime.fromisoformat(value[:19])
        except ValueError:
            return members
        return f"{match[1]} {match[2]}{match[3] if keep_fraction else ''}"
    return members
