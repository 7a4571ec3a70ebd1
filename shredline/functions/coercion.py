"""Type coercion from JSON values to column types.

Each function takes a VARIANT and returns the typed value, or null if it is invalid for the type.
Spark's own casts would hide bad data: they truncate 1.5 to 1 and turn the number 7 into the string "7".
"""

from shredline.functions.json_values import (
    array_length,
    is_integer,
    is_object,
    value_at,
)
from shredline.functions.naming import ascii_lower
from shredline.functions.oversized_json import to_json_text, reassemble_string
from shredline.functions.value_text import float_text
from shredline.plans.model import parse_decimal_type

# Accepted string formats for numbers, booleans, dates and timestamps.
_SPACE = r"\p{IsWhite_Space}*"
_INT = rf"\A{_SPACE}([+-]?[0-9]+)(\.0+)?{_SPACE}\z"
_DECIMAL = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?"
_FLOAT = (
    rf"(?i)\A{_SPACE}(?:[+-](?=nan))?([+-]?({_DECIMAL}|inf|infinity)|nan){_SPACE}\z"
)
_EXACT = rf"(?i)\A{_SPACE}([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:e([+-]?[0-9]+))?{_SPACE}\z"
_TRUE = r"(?i)\A(true|t|yes|y|on|1)\z"
_FALSE = r"(?i)\A(false|f|no|n|off|0)\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_OFFSET = rf"[+-]{_HOUR_MINUTE}"
_LOCAL_DATE_TIME = rf"{_DATE}[T ]{_HOUR_MINUTE}:[0-5][0-9](\.[0-9]+)?"
_DATE_TIME = rf"\A{_LOCAL_DATE_TIME}(Z|{_OFFSET})?\z"
_MIDNIGHT = rf"\A({_DATE})([T ]00:00:00(\.0+)?(Z|{_OFFSET})?)?\z"

# JSON text up to the next comma or colon that is not inside a string.
_UP_TO_SEPARATOR = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^",:]++)*+[,:])'
# An escape sequence, a run of printable ASCII or a run of any other characters.
_TEXT_SEGMENT = r"\\u....|\\.|[ -~&&[^\\]]+|[^ -~]+"
# A JSON array of strings that need no escaping, in which "," can only be an element separator.
_PLAIN_STRING_ARRAY = r'\A(\[(?:"(?!,)[ !#-\[\]-~]*+",?+)*+\])\z'


def as_str(value: str) -> str:
    """Return a JSON string unchanged."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN {_text(value)} ELSE {reassemble_string(value)} END"


def as_int(value: str) -> str:
    """Coerce a whole number, an integer string or a boolean to bigint, if it fits in 64 bits."""
    number = f"try_cast({value} AS double)"
    return f"""CASE
        WHEN schema_of_variant({value}) IN ('BIGINT', 'BOOLEAN') THEN try_cast({value} AS bigint)
        WHEN schema_of_variant({value}) != 'DOUBLE'
            THEN try_cast({_extract_or_null(value, _INT)} AS bigint)
        WHEN {number} % 1 = 0 AND {number} < {2**63}D THEN try_cast({number} AS bigint)
    END"""


def as_float(value: str) -> str:
    """Coerce a number, a numeric string or a boolean to double. Negative zero becomes zero."""
    return f"""(0D + IF(
        schema_of_variant({value}) = 'STRING',
        try_cast({_extract_or_null(value, _FLOAT)} AS double),
        try_cast({value} AS double)
    ))"""


def as_bool(value: str) -> str:
    """Coerce a boolean, the number 1 or 0, or a case-insensitive string such as ``yes`` or ``off`` to boolean."""
    return f"""CASE
        WHEN schema_of_variant({value}) = 'BOOLEAN' THEN try_cast({value} AS boolean)
        WHEN schema_of_variant({value}) != 'STRING'
            THEN CASE try_cast({value} AS double) WHEN 1 THEN true WHEN 0 THEN false END
        WHEN {_text(value)} RLIKE r'{_TRUE}' THEN true
        WHEN {_text(value)} RLIKE r'{_FALSE}' THEN false
    END"""


def as_time(value: str) -> str:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC unless it has an offset."""
    text = _text(value)
    local_time = rf"regexp_replace({text}, r'(Z|{_OFFSET})\z', '')"
    offset = rf"regexp_extract(concat({text}, '+00:00'), r'{_OFFSET}', 0)"
    local_micros = f"unix_micros(try_cast(concat({local_time}, 'Z') AS timestamp))"
    offset_micros = f"bigint(CAST({offset} AS INTERVAL HOUR TO MINUTE)) * 60000000"
    return rf"""CASE
        WHEN {text} RLIKE r'\A{_LOCAL_DATE_TIME}Z\z' THEN try_cast({text} AS timestamp)
        WHEN {text} RLIKE r'{_DATE_TIME}' THEN timestamp_micros({local_micros} - {offset_micros})
        WHEN {text} RLIKE r'\A{_DATE}\z' THEN try_cast(concat({text}, 'T00:00:00Z') AS timestamp)
    END"""


def as_date(value: str) -> str:
    """Parse an ISO 8601 date or midnight datetime as a date, ignoring any time zone offset."""
    return f"try_cast({_extract_or_null(value, _MIDNIGHT)} AS date)"


def as_decimal(value: str, precision: int, scale: int) -> str:
    """Coerce a number or numeric string to decimal, if it fits the precision and scale without rounding."""
    sign, whole, fraction, exponent = (
        f"regexp_extract({_text(value)}, r'{_EXACT}', {group})" for group in range(1, 5)
    )
    components = f"""named_struct(
        'sign', {sign},
        'digits', nullif({whole} || {fraction}, ''),
        'point', length({whole}) + coalesce(try_cast(nullif({exponent}, '') AS double), 0)
    )"""
    significand = "trim(BOTH '0' FROM number.digits)"
    power = "(number.point - length(trim(TRAILING '0' FROM number.digits)))"
    return f"""transform(array({components}), number -> CAST(CASE
        WHEN {significand} = '' THEN '0'
        WHEN {power} >= {-scale} AND length({significand}) + {power} <= {precision - scale}
            THEN concat(number.sign, {significand}, 'e', int({power}))
    END AS decimal({precision}, {scale})))[0]"""


def as_list(value: str) -> str:
    """Serialize an array as ASCII JSON like ``["a", null]``, unless its first element is an object."""
    item_text = f"""CASE
        WHEN schema_of_variant(item) = 'STRING' OR {is_integer("item")} THEN to_json(item)
        WHEN schema_of_variant(item) RLIKE '^(DECIMAL|DOUBLE)'
            THEN {float_text("try_cast(item AS double)")}
        ELSE regexp_replace({to_json_text("item")}, r'{_UP_TO_SEPARATOR}', '$1 ')
    END"""
    items = f"transform({value_at(value, (), 'array<variant>')}, item -> {item_text})"
    text = f"concat('[', array_join({items}, ', '), ']')"
    fast_path = f"""replace(get(regexp_extract_all(to_json({value}), r'{_PLAIN_STRING_ARRAY}'), 0), '","', '", "')"""
    return f"CASE WHEN NOT {is_object(value, (0,))} THEN coalesce({fast_path}, {_escape_non_ascii(text)}) END"


def as_blank_str(value: str) -> str:
    """Return an empty string if :func:`as_str` accepts the value, otherwise null."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' OR {reassemble_string(value)} IS NOT NULL THEN '' END"


def as_blank_list(value: str) -> str:
    """Return an empty string if :func:`as_list` accepts the value, otherwise null."""
    return f"CASE WHEN {array_length(value)} IS NOT NULL AND NOT {is_object(value, (0,))} THEN '' END"


BLANK_COERCIONS = {"str": as_blank_str, "list": as_blank_list}
COERCIONS = {
    "int": as_int,
    "float": as_float,
    "str": as_str,
    "bool": as_bool,
    "time": as_time,
    "date": as_date,
    "list": as_list,
}


def coerce(value: str, column_type: str, validate_only: bool = False) -> str:
    """Coerce a value to a column type. With ``validate_only`` (text types only), valid values become ""."""
    if precision_and_scale := parse_decimal_type(column_type):
        return as_decimal(value, *precision_and_scale)
    return (BLANK_COERCIONS if validate_only else COERCIONS)[column_type](value)


def _text(value: str) -> str:
    return f"try_cast({value} AS string)"


def _extract_or_null(value: str, pattern: str) -> str:
    """Extract the first capture group, or null if there is no match: casting "" would incur exception overhead."""
    return f"get(regexp_extract_all({_text(value)}, r'{pattern}'), 0)"


def _escape_non_ascii(text: str) -> str:
    """Replace everything but printable ASCII in JSON text with lowercase UTF-16 escapes."""
    code_units = ascii_lower("hex(encode(piece, 'UTF-16BE'))")
    escaped = rf"""CASE
        WHEN ascii(piece) > 126 THEN regexp_replace({code_units}, '....', r'\\u$0')
        WHEN startswith(piece, '\\u') THEN {ascii_lower("piece")}
        ELSE piece
    END"""
    segments = f"regexp_extract_all({text}, r'{_TEXT_SEGMENT}', 0)"
    return f"array_join(transform({segments}, piece -> {escaped}), '')"
