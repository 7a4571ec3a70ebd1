"""SQL expressions for well-formed JSON that exceeds the limits of Spark's VARIANT parser.

The parser rejects strings over 20 million characters and nesting beyond 1,000 levels, where its
recursion would soon overflow the stack. Such documents are rewritten to fit: long strings are split
into chunks and deeply nested values are hex-encoded, each inside a wrapper object. All other paths
are unchanged. :func:`reassemble_string` and :func:`to_json_text` restore the original values.
"""

from shredline.functions.sql_text import quoted

MAX_DEPTH = 1000
CHUNK_MARKER = "shredline:part"

_MAX_STRING_LENGTH = 19_000_000
_MAX_VARIANT_DEPTH = 500
_NO_LIMIT = 2**31 - 1

# JSON fragments that wrap and separate the chunks of a long string, and wrap a deeply nested value.
_PARTS_START = f'{{"{CHUNK_MARKER}":[{{"{CHUNK_MARKER}":'
_SEAM = f'"}},{{"{CHUNK_MARKER}":"'
_PARTS_END = f'}},{{"{CHUNK_MARKER}":null}}]}}'
_DEEP_START = '{"shredline:deep":"'
_DEEP_END = '","shredline:end":null}'

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_OR_GAP = rf'{_STRING}|[^"]++'
_BRACKET_OR_GAP = rf'(?:{_STRING}|[^"\[\]{{}}]++)++|.'
_STRING_CHUNK = r"(?:\\u[dD][89abAB]..\\u....|\\u....|\\.|[^\\]{1,1000}+){1,1000}+"
_OVERLONG_KEY = r'"[^"]{10000,}+"(?=\s*+:)'


def is_well_formed(text: str) -> str:
    """Check that the text is exactly one JSON value, of any size or depth, without materializing it.

    Only a single value is valid both as an array's contents and as the value of an object key.
    """
    checksum = f"xxhash64({text})"
    wrapped_json = f"""concat('{{"a":[', value, '],"b":', value, ',"checksum":', {checksum}, '}}')"""
    checksum_matches = f"from_json({wrapped_json}, 'checksum bigint', {_parser_options(_NO_LIMIT)}).checksum <=> {checksum}"
    return f"""exists(array(regexp_replace({text}, r'{_OVERLONG_KEY}', '""')), value -> {checksum_matches})"""


def parse_oversized(text: str) -> str:
    """Parse well-formed JSON as a VARIANT; null if it still exceeds the limits after rewriting."""
    return f"from_json({_chunk_long_strings(_collapse_deep_nesting(text))}, 'variant', {_parser_options(MAX_DEPTH)})"


def reassemble_string(value: str) -> str:
    """Reassemble a string from its chunks; null if the value is not a chunked string."""
    chunks = f"""try_variant_get({value}, '$["{CHUNK_MARKER}"]', 'array<struct<{quoted(CHUNK_MARKER)}: string>>')"""
    return f"array_join({chunks}.{quoted(CHUNK_MARKER)}, '')"


def to_json_text(value: str) -> str:
    """Serialize a value to compact JSON, restoring chunked strings and deeply nested values."""
    reassembled = f"replace(replace(replace(to_json({value}), '{_PARTS_END}'), '{_SEAM}'), '{_PARTS_START}')"
    segments = rf"split(json, r'\Q{_DEEP_START}\E|\Q{_DEEP_END}\E')"
    decoded = f"array_join(transform({segments}, (piece, i) -> IF(i % 2 = 0, piece, string(unhex(piece)))), '')"
    return f"transform(array({reassembled}), json -> IF(contains(json, '{_DEEP_START}'), {decoded}, json))[0]"


def _chunk_long_strings(text: str) -> str:
    chunks = f"array_join(regexp_extract_all(piece, r'{_STRING_CHUNK}', 0), '{_SEAM}')"
    is_long_string = (
        f"""octet_length(piece) > {_MAX_STRING_LENGTH} AND startswith(piece, '"')"""
    )
    rewritten = f"IF({is_long_string}, concat('{_PARTS_START}', {chunks}, '{_PARTS_END}'), piece)"
    return f"array_join(transform(regexp_extract_all({text}, r'{_STRING_OR_GAP}', 0), piece -> {rewritten}), '')"


def _collapse_deep_nesting(text: str) -> str:
    """Hex-encode values beyond the depth limit, finding their boundaries in one pass over the brackets."""
    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    boundaries = f"""aggregate(
        tokens,
        named_struct('depth', 0, 'place', 1, 'cuts', array(1)),
        (scan, token) -> named_struct(
            'depth', scan.depth + int({is_opening}) - int({is_closing}),
            'place', scan.place + 1,
            'cuts', CASE
                WHEN scan.depth = {_MAX_VARIANT_DEPTH} AND {is_opening} THEN array_append(scan.cuts, scan.place)
                WHEN scan.depth = {_MAX_VARIANT_DEPTH + 1} AND {is_closing} THEN array_append(scan.cuts, scan.place + 1)
                ELSE scan.cuts
            END
        ),
        scan -> array_append(scan.cuts, scan.place)
    )"""
    segment = "array_join(slice(tokens, cuts[i], cuts[i + 1] - cuts[i]), '')"
    rewritten = f"IF(i % 2 = 0, {segment}, concat('{_DEEP_START}', hex({segment}), '{_DEEP_END}'))"
    segments = f"transform(sequence(0, size(cuts) - 2), i -> {rewritten})"
    collapsed = f"transform(array({boundaries}), cuts -> array_join({segments}, ''))"
    return f"transform(array(regexp_extract_all({text}, r'{_BRACKET_OR_GAP}', 0)), tokens -> {collapsed}[0])[0]"


def _parser_options(max_depth: int) -> str:
    strict_options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
    return f"map({strict_options}, 'maxNestingDepth', '{max_depth}', 'maxNumLen', '{_NO_LIMIT}')"
