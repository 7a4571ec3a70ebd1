"""Endpoint definitions: the landing table, the path to the records and the target models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from shredline.errors import DeclarationError
from shredline.plans.model import Model, validate_identifier
from shredline.plans.paging import LookupPaging, Paging, PagingRule, SinglePage
from shredline.plans.paths import WILDCARD, parse_body_path


@dataclass(frozen=True)
class Landing:
    """The landing table for an endpoint's raw responses, with one row per HTTP attempt.

    Attributes:
        table: The table name in the landing zone.
        request_column: The column holding the requested offset, cursor or URL, if paginated.
        endpoint_name: The ``endpoint_name`` column value to filter on when endpoints share a table.
    """

    table: str
    request_column: str | None = None
    endpoint_name: str | None = None


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint and its target tables.

    Attributes:
        name: Identifies the endpoint's runs and watermarks. Must be unique within a warehouse.
        models: The tables populated from each record, parent tables first.
        landing: The landing table for raw responses.
        entrypoint: The dotted path to the records in a response body. Defaults to the whole body.
        paging: The pagination strategy. Defaults to the service's, or to no pagination.
        incremental: Whether each run resumes where the source's last published run ended.
        path: The URL path relative to the service's base URL. Defaults to the endpoint name.
        params: Query parameters sent with every request.
        body: A JSON body to POST, such as a GraphQL query. If omitted, requests use GET.
        backoff_seconds: The delay before the first retry of a request.
    """

    name: str
    models: Sequence[Model]
    landing: Landing
    entrypoint: str | None = None
    paging: Paging | None = None
    incremental: bool = False
    path: str | None = None
    params: Mapping[str, Any] = field(default_factory=dict)
    body: Mapping[str, Any] | None = None
    backoff_seconds: float = 1.0

    def __post_init__(self) -> None:
        validate_identifier(self.name, "endpoint")
        object.__setattr__(self, "models", tuple(self.models))
        if not self.models or len({model.name for model in self.models}) < len(
            self.models
        ):
            raise DeclarationError(
                f"endpoint {self.name} needs models, each of its own name"
            )
        for model in self.models:
            if not model.keys:
                raise DeclarationError(f"model {model.name} needs a key to be loaded")
        if WILDCARD in parse_body_path(self.entrypoint):
            raise DeclarationError(
                f"entrypoint {self.entrypoint!r} must lead to a single value"
            )
        if self.is_paged and self.landing.request_column is None:
            raise DeclarationError(f"paged endpoint {self.name} needs a request column")
        if self.incremental and isinstance(
            self.paging, SinglePage | LookupPaging | PagingRule
        ):
            raise DeclarationError(
                f"endpoint {self.name} has no position to resume from"
            )

    @property
    def is_paged(self) -> bool:
        """Whether a run can make more than one request."""
        return not (self.paging is None or isinstance(self.paging, SinglePage))

    def keys_only(self, *models: Model) -> Endpoint:
        """Return a copy that reads only the key columns of the given models (all by default)."""
        return replace(
            self, models=[model.only(*model.keys) for model in models or self.models]
        )

    def without_texts(self) -> Endpoint:
        """Return a copy with free-text columns blanked.

        Run outcomes are unaffected; see :meth:`Model.without_texts`.
        """
        return replace(self, models=[model.without_texts() for model in self.models])
