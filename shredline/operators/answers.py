"""Deduplicate and parse HTTP attempts into one response per request."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shredline.functions.json_values import (
    DOCUMENT_ROOT,
    JsonProjection,
    array_length,
    is_integer,
    parse_json_strict,
    value_at,
)
from shredline.functions.oversized_json import is_well_formed
from shredline.functions.sql_text import literal
from shredline.operators.frames import RUN_KEYS, get_latest_records, select
from shredline.plans import (
    ChainPaging,
    CursorPaging,
    Endpoint,
    LookupPaging,
    PagingRule,
)
from shredline.plans.paths import Steps, parse_body_path

REQUEST_KEYS = (*RUN_KEYS, "request_key")
IS_HTTP_SUCCESS = "http_status BETWEEN 200 AND 299"

_COPY_KEYS = ["response_id", "etl_copy"]
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_EMPTY_BODY = rf"\A{_JSON_WHITESPACE}(\{{{_JSON_WHITESPACE}\}}|\[{_JSON_WHITESPACE}\]|null){_JSON_WHITESPACE}\z"


def request_key(request_expr: str) -> str:
    """An offset, cursor or URL as a join key. Null, the cursor of a first page, has one too."""
    return f"coalesce(concat('=', {request_expr}), '')"


def get_latest_attempts(responses_df: DataFrame) -> DataFrame:
    """Return the latest attempt for each request, even if an earlier one succeeded."""
    keyed_df = select(responses_df, "*", request_key=request_key("request"))
    return get_latest_records(keyed_df, REQUEST_KEYS, ["response_id"])


def get_latest_attempts_with_counts(responses_df: DataFrame) -> DataFrame:
    """Like :func:`get_latest_attempts`, but add ``attempts``, the number of distinct attempts per request."""
    deduplicated_df = get_latest_records(responses_df, ["response_id"], ["response_id"])
    keyed_df = select(deduplicated_df, "*", request_key=request_key("request"))
    return get_latest_records(
        keyed_df, REQUEST_KEYS, ["response_id"], attempts="count(*)"
    )


def parse_pages(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse each response body once and classify it. Adds these columns:

    * ``document``: the parsed body of a successful response, for :func:`records_array`.
    * ``record_count``: the number of records at the entrypoint; null if the response is unreadable.
    * ``fault``: why it is unreadable: timeout, status, malformed or no_entrypoint; or
      beyond_limits if it is well-formed but exceeds VARIANT limits.
    * ``state``: the page state: blank (end of pagination), filled or broken.
    * ``link``: the cursor or URL of the next page.
    """
    text_df = select(responses_df, "*", _text=f"IF({IS_HTTP_SUCCESS}, body, NULL)")
    parsed_df = select(
        text_df, *responses_df.columns, document=parse_json_strict("_text")
    )
    return select(
        select(parsed_df, "*", record_count=_record_count(endpoint)),
        "*",
        fault=f"""CASE
            WHEN http_status IS NULL THEN 'timeout'
            WHEN NOT {IS_HTTP_SUCCESS} THEN 'status'
            WHEN document IS NULL THEN IF({is_well_formed("body")}, 'beyond_limits', 'malformed')
            WHEN record_count IS NULL THEN 'no_entrypoint'
        END""",
        state=f"""CASE
            WHEN http_status = 400 OR record_count = 0 THEN 'blank'
            WHEN record_count > 1 THEN 'filled'
            WHEN document IS NOT NULL AND body RLIKE r'{_EMPTY_BODY}' THEN 'blank'
            WHEN record_count > 0 THEN 'filled'
            ELSE 'broken'
        END""",
        link=_link(endpoint),
    )


def parse_latest_responses(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one parsed page per request. This is the only step that shuffles response bodies."""
    return parse_pages(get_latest_attempts(responses_df), endpoint).drop("body")


def transform_latest_responses(
    responses_df: DataFrame, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Derive narrow rows from the latest responses in a Parquet landing table, without shuffling bodies.

    ``compute`` is applied map-side to every attempt and must preserve ``response_id`` and
    ``etl_copy``. Rows from superseded and duplicate attempts are dropped afterwards.
    """
    numbered_df = with_copy_numbers(responses_df)
    keyed_df = select(
        numbered_df,
        *RUN_KEYS,
        "response_id",
        "etl_copy",
        request_key=request_key("request"),
    )
    latest_keys_df = get_latest_records(keyed_df, REQUEST_KEYS, _COPY_KEYS).select(
        *_COPY_KEYS
    )
    return compute(numbered_df).join(latest_keys_df, _COPY_KEYS).drop("etl_copy")


def with_copy_numbers(responses_df: DataFrame) -> DataFrame:
    """Add ``etl_copy``, a hash of the file path and row index that distinguishes duplicate responses."""
    return select(
        responses_df, "*", etl_copy="xxhash64(_metadata.file_path, _metadata.row_index)"
    )


def summarise_responses(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return response metadata without the payload. It is sufficient for pagination and cheap to shuffle."""
    return parse_pages(responses_df, endpoint).drop("body", "document")


def is_unreadable(endpoint: Endpoint) -> str:
    """Build a SQL predicate for failed responses. A blank page marks the end of pagination and is not a failure."""
    is_listing = endpoint.is_paged and not isinstance(endpoint.paging, LookupPaging)
    return "state = 'broken'" if is_listing else "fault IS NOT NULL"


def get_unreadable_responses(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the latest responses that need a retry, with their ``body``, ``fault`` and number of ``attempts``.

    Readable bodies are dropped before the attempts are shuffled.
    """
    attempts_df = select(
        parse_pages(responses_df, endpoint),
        *(name for name in responses_df.columns if name not in ("request", "body")),
        request="string(request)",
        body=f"IF({is_unreadable(endpoint)}, body, NULL)",
        fault=f"IF({is_unreadable(endpoint)}, fault, NULL)",
    )
    return get_latest_attempts_with_counts(attempts_df).where("fault IS NOT NULL")


def records_path_steps(endpoint: Endpoint) -> Steps:
    """Return the JSON path to an endpoint's records within a ``document``."""
    if isinstance(endpoint.paging, LookupPaging):
        return DOCUMENT_ROOT
    return DOCUMENT_ROOT + parse_body_path(endpoint.entrypoint)


def records_array(endpoint: Endpoint, record_type: str = "variant") -> str:
    """Build a SQL expression for the records in a ``document``, wrapping a single value in an array."""
    steps = records_path_steps(endpoint)
    singleton_expr = f"array({value_at('document', steps, record_type)})"
    if isinstance(endpoint.paging, LookupPaging):
        return singleton_expr
    return f"coalesce({value_at('document', steps, f'array<{record_type}>')}, {singleton_expr})"


def extract_records(
    pages_df: DataFrame, endpoint: Endpoint, record_type: str = "variant"
) -> DataFrame:
    """Explode readable pages into one row per record, with ``position`` and ``record`` columns."""
    passthrough_columns = [name for name in pages_df.columns if name != "document"]
    records_expr = f"IF(record_count > 0, {records_array(endpoint, record_type)}, NULL)"
    return pages_df.selectExpr(
        *passthrough_columns, f"posexplode({records_expr}) AS (position, record)"
    )


def _record_count(endpoint: Endpoint) -> str:
    if isinstance(endpoint.paging, LookupPaging):
        return "IF(document IS NULL, NULL, 1)"
    steps = records_path_steps(endpoint)
    singleton_count_expr = f"IF({value_at('document', steps)} IS NULL, NULL, 1)"
    return f"coalesce({array_length('document', steps)}, {singleton_count_expr})"


def _link(endpoint: Endpoint) -> str:
    """Build a SQL expression for the next-page link, a non-empty string at the link path. Cursors may also be integers."""
    if isinstance(endpoint.paging, PagingRule):
        rule_expr = f"transform(array({value_at('document', DOCUMENT_ROOT)}), page -> string({endpoint.paging.note('page')}))"
        return f"IF(record_count IS NULL, NULL, {rule_expr}[0])"
    if not isinstance(endpoint.paging, ChainPaging):
        return literal(None)
    steps = DOCUMENT_ROOT + parse_body_path(endpoint.paging.link_path)
    value_expr = JsonProjection.of("document", [steps]).at(steps).sql
    is_valid_type = "schema_of_variant(found) = 'STRING'"
    if isinstance(endpoint.paging, CursorPaging):
        is_valid_type += f" OR {is_integer('found')}"
    string_expr = f"IF({is_valid_type}, nullif(try_cast(found AS string), ''), NULL)"
    return f"IF(record_count IS NULL, NULL, transform(array({value_expr}), found -> {string_expr})[0])"
