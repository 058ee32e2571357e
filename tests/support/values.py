"""Pure-Python reference implementation of the JSON parsing and casting rules."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

_DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)
_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?"
)


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(document, expected_type=dict):
    """Parse a JSON document, returning None if it is malformed or not of the expected type."""
    try:
        value = json.loads(
            document or "", parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def unwrap_extended_json(value):
    if isinstance(value, list):
        return [unwrap_extended_json(element) for element in value]
    if not isinstance(value, dict):
        return value
    if list(value) == ["$oid"] and isinstance(value["$oid"], str):
        return value["$oid"]
    if list(value) == ["$date"] and time(value["$date"]):
        return time(value["$date"]).isoformat(" ", "seconds")
    return {name: unwrap_extended_json(member) for name, member in value.items()}


def get(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def enumerate_array(value):
    return list(enumerate(value, start=1)) if isinstance(value, list) else []


def text(value):
    if value is None or isinstance(value, str):
        return value
    return (
        str(value) if isinstance(value, Decimal) else json.dumps(value, separators=",:")
    )


def fit(number, precision, scale):
    """Cast to decimal(precision, scale), rounding half away from zero. Return None on overflow."""
    if number is None:
        return None
    rounded = _DECIMAL_CONTEXT.quantize(Decimal(number), Decimal(1).scaleb(-scale))
    return rounded if abs(rounded) < 10 ** (precision - scale) else None


def parse_money(value, precision=19, scale=5):
    match = re.fullmatch(
        r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", text(value) or "", re.ASCII
    )
    return fit(text(value), precision, scale) if match else None


def parse_integer(value, bits=32):
    if not re.fullmatch(r"[-+]?\d+", text(value) or "", re.ASCII):
        return None
    return int(value) if -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1) else None


def time(value):
    match = (
        re.fullmatch(_TIMESTAMP_PATTERN, value, re.ASCII)
        if isinstance(value, str)
        else None
    )
    try:
        return datetime.fromisoformat(match[1]) if match else None
    except ValueError:
        return None
