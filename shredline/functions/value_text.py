"""Canonical string representations of typed values, used in hashes and keys."""

from shredline.functions.times import to_utc_ntz


def bool_text(value: str) -> str:
    """Format a boolean as ``True`` or ``False``."""
    return f"CASE {value} WHEN true THEN 'True' WHEN false THEN 'False' END"


def float_text(value: str) -> str:
    """Format a double in its shortest form, such as ``12.0``, ``0.0001``, ``1e+16`` or ``nan``.

    Java formats some very large and very small numbers with more digits than necessary. For those,
    use the lowest precision that round-trips to the same value.
    """
    text = f"string({value})"
    candidates = f"transform(sequence(0, 16), digits -> format_string('%.' || digits || 'e', {value}))"
    return rf"""CASE
        WHEN abs({value}) >= 1e-3 AND abs({value}) < 1e7 OR {value} = 0 THEN {text}
        WHEN abs({value}) >= 1e-4 AND abs({value}) < 1e16
            THEN regexp_extract(string(CAST({value} AS decimal(38, 21))), r'(.*\..+?)0*$')
        WHEN abs({value}) < double('Infinity') THEN get(filter({candidates}, spelt -> double(spelt) = {value}), 0)
        ELSE replace(replace({text}, 'Infinity', 'inf'), 'NaN', 'nan')
    END"""


def time_text(value: str) -> str:
    """Format a timestamp like ``2025-01-31 08:00:00+00:00``, with six fractional digits if nonzero."""
    width = f"IF(unix_micros({value}) % 1000000 = 0, 19, 26)"
    return f"concat(rpad(string({to_utc_ntz(value)}), {width}, '0'), '+00:00')"


_FORMATTERS = {"bool": bool_text, "float": float_text, "time": time_text}


def value_text(value: str, column_type: str) -> str:
    """Format a value as a string according to its model column type, preserving nulls."""
    formatter = _FORMATTERS.get(column_type)
    return formatter(value) if formatter else f"string({value})"
