"""Helpers for coercing JSON values to column types and hashing rows."""

import hashlib
import json
import re
from datetime import UTC, date, datetime
from decimal import Context, Decimal, DecimalException, Inexact, InvalidOperation

ABSENT = object()

_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
_TIME = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


class JsonDecimal(float):
    """A JSON number with a decimal point or exponent, with its exact value preserved as a Decimal."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.exact = Decimal(text)
        return number


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_float=JsonDecimal)
    except (TypeError, ValueError):
        return ABSENT


def get_at_path(value, steps, default=None):
    for step in steps:
        if isinstance(step, str) and isinstance(value, dict) and step in value:
            value = value[step]
        elif (
            isinstance(step, int)
            and isinstance(value, list)
            and -len(value) <= step < len(value)
        ):
            value = value[step]
        else:
            return default
    return value


def json_type(value):
    return _TYPE_NAMES.get(type(value), "number")


def as_int(value):
    if isinstance(value, str):
        match = re.fullmatch(r"([+-]?[0-9]+)(\.0+)?", value.strip(_WHITE_SPACE))
        value = match and int(match[1])
    elif isinstance(value, JsonDecimal):
        value = (
            int(value.exact) if value.exact == value.exact.to_integral_value() else None
        )
    return int(value) if isinstance(value, int) and -(2**63) <= value < 2**63 else None


def as_float(value):
    if isinstance(value, str):
        value = value.strip(_WHITE_SPACE)
        if not re.fullmatch(r"[-+.0-9A-Za-z]+", value):
            return None
    try:
        return float(value) + 0.0
    except (TypeError, ValueError):
        return None


def as_str(value):
    return value if isinstance(value, str) else None


def as_bool(value):
    if isinstance(value, str):
        true_values = dict.fromkeys("true t yes y on 1".split(), True)
        return (true_values | dict.fromkeys("false f no n off 0".split(), False)).get(
            value.lower()
        )
    return bool(value) if isinstance(value, int | float) and value in (0, 1) else None


def as_time(value):
    if not isinstance(value, str) or not _TIME.fullmatch(value):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)


def as_date(value):
    if as_time(value) is None or re.search("[1-9]", re.split("[Z+-]", value[10:])[0]):
        return None
    return date.fromisoformat(value[:10])


def as_money(value):
    text = str(value.exact if isinstance(value, JsonDecimal) else value).strip(
        _WHITE_SPACE
    )
    if not re.fullmatch(r"[-+.0-9Ee]+", text):
        return None
    try:
        return (
            Decimal(text).quantize(
                Decimal("0.01"), context=Context(18, traps=[Inexact, InvalidOperation])
            )
            + 0
        )
    except DecimalException:
        return None


def as_list(value):
    is_plain_list = isinstance(value, list) and not (
        value and isinstance(value[0], dict)
    )
    return json.dumps(value) if is_plain_list else None


PARSERS = {
    "int": as_int,
    "float": as_float,
    "str": as_str,
    "bool": as_bool,
    "time": as_time,
    "list": as_list,
}
PARSERS |= {"date": as_date, "decimal(18,2)": as_money}


def hash_text(values):
    return "|".join(
        "" if values[name] is None else str(values[name]) for name in sorted(values)
    )


def row_hash(values):
    return hashlib.md5(hash_text(values).encode()).digest()
