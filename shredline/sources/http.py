"""HTTP client with retries and rate limiting."""

import random
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from urllib.parse import quote

# Transient failures that may succeed on retry: connection reset, timeout, rate limit, server error.
RETRIABLE_STATUSES = (104, 408, 429, 500, 502, 503, 504)

_TIMEOUT_SECONDS = 10


@dataclass(frozen=True)
class Request:
    """A GET request, or a JSON POST request if ``body`` is set."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    body: str | None = None


@dataclass(frozen=True)
class Response:
    """The result of one attempt. ``status`` is None if no response was received."""

    status: int | None
    body: str | None = None
    retry_after: str | None = None
    received_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def succeeded(self) -> bool:
        """Whether the status is 2xx."""
        return self.status is not None and 200 <= self.status < 300


def send(request: Request) -> Response:
    """Send a request once, without retries. Headers are not forwarded on redirects."""
    http_request = urllib.request.Request(
        quote(request.url, safe="%/:=&?~+!$,;'@()*[]")
    )
    if request.body is not None:
        http_request.data = request.body.encode()
        http_request.add_header("Content-Type", "application/json")
    for name, value in request.headers.items():
        http_request.add_unredirected_header(name, value)
    try:
        try:
            http_response = urllib.request.urlopen(
                http_request, timeout=_TIMEOUT_SECONDS
            )
        except urllib.error.HTTPError as http_error:
            http_response = http_error
        with http_response:
            body = http_response.read().decode(errors="replace")
            return Response(
                http_response.status, body, http_response.headers.get("Retry-After")
            )
    except (OSError, HTTPException):
        return Response(None)


@dataclass(frozen=True)
class HttpConfig:
    """HTTP client configuration. It is sent to the executors, so its callables must be picklable."""

    transport: Callable[[Request], Response] = send
    sleep: Callable[[float], None] = time.sleep
    max_attempts: int = 5


class RateLimitedClient:
    """A thread-safe client that sends requests at least ``interval`` seconds apart."""

    def __init__(
        self, http: HttpConfig, backoff_seconds: float = 1.0, interval: float = 0.0
    ) -> None:
        self._http = http
        self._backoff_seconds = backoff_seconds
        self._interval = interval
        self._next_turn = 0.0
        self._turns = threading.Lock()

    def attempts(self, request: Request) -> list[Response]:
        """Send a request, retrying transient failures up to the attempt limit; return every response."""
        responses: list[Response] = []
        while True:
            self._await_turn()
            response = self._http.transport(request)
            responses.append(response)
            is_final = (
                response.status is not None
                and response.status not in RETRIABLE_STATUSES
            )
            if is_final or len(responses) >= self._http.max_attempts:
                return responses
            backoff = (
                self._backoff_seconds
                * 2 ** (len(responses) - 1)
                * random.uniform(1, 1.25)
            )
            self._http.sleep(_parse_retry_after(response) or backoff)

    def _await_turn(self) -> None:
        with self._turns:
            now = time.monotonic()
            scheduled_at = max(now, self._next_turn)
            self._next_turn = scheduled_at + self._interval
        if scheduled_at > now:
            self._http.sleep(scheduled_at - now)


def _parse_retry_after(response: Response) -> float:
    """Parse the Retry-After header (seconds or a date) into a delay in seconds; 0 if missing or invalid."""
    header = (response.retry_after or "").strip()
    if header.isdecimal():
        return float(header)
    try:
        return max(
            (parsedate_to_datetime(header) - response.received_at).total_seconds(), 0.0
        )
    except (TypeError, ValueError):
        return 0.0
