"""Call a live API from the executors and write every raw attempt to the landing zone.

Sources are fetched in parallel, and each source's lookups are split into concurrent buckets
(``lane``). A listing is paginated sequentially, because each page determines whether there is
another. Validation is deferred to the load, which can be rerun without calling the API again.
"""

import base64
import json
import os
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import batched, count, groupby
from typing import Any
from urllib.parse import urlencode, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shredline.errors import DeclarationError, SettingError
from shredline.functions.sql_text import literal
from shredline.operators.answers import IS_HTTP_SUCCESS, get_latest_attempts
from shredline.operators.frames import RUN_KEYS, select
from shredline.plans import (
    BearerAuth,
    ChainPaging,
    CursorPaging,
    Endpoint,
    LookupPaging,
    OffsetPaging,
    PagingRule,
    Service,
)
from shredline.plans.paths import parse_body_path
from shredline.sinks.folders import ScratchDir
from shredline.sources.http import RateLimitedClient, HttpConfig, Request, Response
from shredline.sources.landing import LandingZone

_ATTEMPT_SCHEMA = pa.schema(
    {
        "run_at": pa.timestamp("us", "UTC"),
        "source_name": pa.string(),
        "request": pa.string(),
        "http_status": pa.int32(),
        "landed_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
    }
)
_ATTEMPTS_PER_BATCH = 200

# A request's offset, cursor or URL, paired with the response from each attempt.
RequestAttempts = tuple[str | None, list[Response]]


@dataclass(frozen=True)
class Fetcher:
    """Fetches one endpoint of a service into a landing zone, one job at a time.

    Attributes:
        service: The service, with its URL, headers, authentication and rate limit.
        endpoint: The endpoint, with its pagination settings.
        http: The HTTP client configuration.
        secrets: Values for the authentication variables; defaults to each executor's
            environment. ``TOKEN_PAY_MAIN`` takes precedence over ``TOKEN`` for source pay-main.
    """

    service: Service
    endpoint: Endpoint
    http: HttpConfig = HttpConfig()
    secrets: Mapping[str, str] | None = field(default=None, repr=False)

    def fetch_runs(self, zone: LandingZone, runs: DataFrame) -> int:
        """Fetch a listing for each ``source_name``, ``run_at`` and ``mark``; return the attempt count."""
        if isinstance(self.endpoint.paging, PagingRule):
            raise DeclarationError(
                f"endpoint {self.endpoint.name} has its own paging rule and can only be loaded"
            )
        return self._land(zone, select(runs, *RUN_KEYS, start="string(mark)", lane="0"))

    def fetch_lookups(self, zone: LandingZone, requests: DataFrame) -> int:
        """Fetch each run's distinct ``request`` URLs that have not yet succeeded; return the attempt count."""
        pending_df = requests.where("request IS NOT NULL").distinct()
        if zone.has_landed(self.endpoint):
            is_cross_origin = f"NOT startswith(request, {literal(urljoin(self.service.base_url, '/'))})"
            completed_df = get_latest_attempts(
                zone.responses(self.endpoint).drop("body")
            ).where(f"{IS_HTTP_SUCCESS} OR {is_cross_origin}")
            pending_df = pending_df.join(completed_df, [*RUN_KEYS, "request"], "anti")
        bucket_expr = (
            f"pmod(xxhash64(run_at, request), {self.endpoint.paging.max_concurrent})"
        )
        return self._land(
            zone, select(pending_df, *RUN_KEYS, start="request", lane=bucket_expr)
        )

    def _land(self, zone: LandingZone, requests: DataFrame) -> int:
        """Fetch and land responses, materializing them first so a later failure cannot resend a request."""
        num_partitions = zone.spark.sparkContext.defaultParallelism
        partitioned_df = requests.repartition(
            num_partitions, "source_name", "lane"
        ).sortWithinPartitions("source_name")
        fetched_df = partitioned_df.mapInArrow(
            self._fetch_batches, from_arrow_schema(_ATTEMPT_SCHEMA)
        )
        # A request's attempts are consecutive within one partition, so this numbering preserves their order.
        index_in_partition = f"monotonically_increasing_id() % {1 << 33}"
        numbered_df = select(
            fetched_df,
            "*",
            number=f"{index_in_partition} * {num_partitions} + spark_partition_id()",
        )
        with ScratchDir(zone.spark) as scratch:
            attempts, attempt_count = scratch.save_counted(numbered_df)
            first_id = zone.last_response_id(self.endpoint) + 1
            responses = select(attempts, "*", response_id=f"number + {first_id}")
            zone.land_responses(responses, self.endpoint)
        return attempt_count

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        request_rows = (row for batch in batches for row in batch.to_pylist())
        for attempts in batched(self._attempts(request_rows), _ATTEMPTS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*attempts))), schema=_ATTEMPT_SCHEMA
            )

    def _attempts(self, request_rows: Iterator[dict[str, Any]]) -> Iterator[tuple]:
        for source, rows in groupby(request_rows, key=lambda row: row["source_name"]):
            client = _AccountClient(self, source)
            for row in rows:
                for request, responses in client.exchanges(row["start"]):
                    for response in responses:
                        yield row[
                            "run_at"
                        ], source, request, response.status, response.received_at, response.body


class _AccountClient:
    """Sends the requests for one source within a Spark task."""

    def __init__(self, fetcher: Fetcher, source: str) -> None:
        service = fetcher.service
        endpoint = fetcher.endpoint
        self._endpoint = endpoint
        self._paging = endpoint.paging
        self._url = f"{service.base_url.rstrip('/')}/{(endpoint.path or endpoint.name).lstrip('/')}"
        self._headers = {**service.headers, **_build_auth_headers(fetcher, source)}
        concurrency = (
            self._paging.max_concurrent if isinstance(self._paging, LookupPaging) else 1
        )
        interval = (
            concurrency / service.requests_per_second
            if service.requests_per_second
            else 0.0
        )
        self._client = RateLimitedClient(
            fetcher.http, endpoint.backoff_seconds, interval
        )

    def exchanges(self, start: str | None) -> Iterator[RequestAttempts]:
        """Fetch from a watermark or a lookup URL, yielding each request with its attempts."""
        if isinstance(self._paging, OffsetPaging):
            yield from self._blocks(start, self._paging)
        elif isinstance(self._paging, ChainPaging):
            yield from self._chain(start, self._paging)
        else:
            yield start, self._ask(start or self._url, self._endpoint.params)

    def _blocks(
        self, watermark: str | None, paging: OffsetPaging
    ) -> Iterator[RequestAttempts]:
        def fetch_page(offset: int) -> RequestAttempts:
            params = {paging.offset_param: offset, paging.limit_param: paging.page_size}
            return str(offset), self._ask(
                self._url, {**self._endpoint.params, **params}
            )

        start = (
            int(watermark)
            if re.fullmatch("[0-9]{1,18}", watermark or "")
            else paging.start_offset
        )
        first_offset = (
            start - (start - paging.start_offset) % paging.page_size * paging.aligned
        )
        with ThreadPoolExecutor(paging.block_pages) as pool:
            for block_start in count(first_offset, paging.block_size):
                block = list(
                    pool.map(
                        fetch_page,
                        range(
                            block_start,
                            block_start + paging.block_size,
                            paging.page_size,
                        ),
                    )
                )
                yield from block
                record_counts = [
                    self._glance(responses[-1])[0] for _, responses in block
                ]
                if min(filter(None, record_counts), default=0) < paging.page_size:
                    return

    def _chain(
        self, watermark: str | None, paging: ChainPaging
    ) -> Iterator[RequestAttempts]:
        position = watermark or paging.first
        visited = set()
        allow_empty_page = bool(watermark) and paging.resume == "skip"
        while position not in visited:
            visited.add(position)
            if isinstance(paging, CursorPaging):
                params = {
                    paging.cursor_param: position,
                    paging.limit_param: paging.page_size,
                }
                responses = self._ask(self._url, {**self._endpoint.params, **params})
            else:
                params = self._endpoint.params if position == paging.first else {}
                responses = self._ask(urljoin(self._url, position), params)
            yield position, responses
            record_count, position = self._glance(responses[-1])
            if position is None or not (record_count or allow_empty_page):
                return
            allow_empty_page = False

    def _ask(self, url: str, params: Mapping[str, Any]) -> list[Response]:
        """Send a request with retries. URLs come from data, so cross-origin ones are skipped and get no status."""
        if urlsplit(url)[:2] != urlsplit(self._url)[:2]:
            return [Response(None, "not requested: the URL is not the service's")]
        query = urlencode(
            {name: value for name, value in params.items() if value is not None}
        )
        if query:
            url += ("&" if "?" in url else "?") + query
        body = None if self._endpoint.body is None else json.dumps(self._endpoint.body)
        return self._client.attempts(Request(url, self._headers, body))

    def _glance(self, response: Response) -> tuple[int, str | None]:
        """Return a page's record count and next cursor or link, which is all that pagination needs."""
        try:
            body = json.loads(response.body or "")
            records = _get_at_path(body, self._endpoint.entrypoint)
        except (ValueError, LookupError):
            return 0, None
        if not response.succeeded or not body:
            return 0, None
        return len(records) if isinstance(records, list) else 1, self._link(body)

    def _link(self, body: Any) -> str | None:
        try:
            link = (
                _get_at_path(body, self._paging.link_path)
                if isinstance(self._paging, ChainPaging)
                else None
            )
        except LookupError:
            return None
        link_types = (str, int) if isinstance(self._paging, CursorPaging) else (str,)
        return str(link) if type(link) in link_types and link != "" else None


def _get_at_path(value: Any, path: str | None) -> Any:
    for segment in parse_body_path(path):
        if not isinstance(value, dict if isinstance(segment, str) else list):
            raise LookupError(path)
        value = value[segment]
    return value


def _build_auth_headers(fetcher: Fetcher, source: str) -> dict[str, str]:
    secrets = os.environ if fetcher.secrets is None else fetcher.secrets
    suffix = re.sub("[^A-Z0-9]", "_", source.upper())

    def get_secret(variable: str) -> str:
        value = secrets.get(f"{variable}_{suffix}") or secrets.get(variable)
        if not value:
            raise SettingError(f"set {variable} on the executors to fetch {source}")
        return value

    auth = fetcher.service.auth
    if auth is None:
        return {}
    if isinstance(auth, BearerAuth):
        return {"Authorization": f"Bearer {get_secret(auth.token_variable)}"}
    credentials = ":".join(
        map(get_secret, (auth.user_variable, auth.password_variable))
    )
    return {"Authorization": f"Basic {base64.b64encode(credentials.encode()).decode()}"}
