"""Service definitions, which group endpoints under shared settings, and the service registry."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from shredline.errors import DeclarationError, UnknownNameError
from shredline.functions.sql_text import literal
from shredline.plans.endpoint import Endpoint
from shredline.plans.paging import Paging, SinglePage


@dataclass(frozen=True)
class BearerAuth:
    """Bearer authentication, with the token read from the requesting process's environment."""

    token_variable: str


@dataclass(frozen=True)
class BasicAuth:
    """Basic authentication, with credentials read from the requesting process's environment."""

    user_variable: str
    password_variable: str


@dataclass(frozen=True)
class Service:
    """A web service. Its entrypoint, paging and parameters are defaults for its endpoints.

    Attributes:
        name: The service name, used to load all of its accounts together.
        endpoints: The endpoints, in load order.
        base_url: The URL that endpoint paths are relative to.
        sources: The accounts (``source_name`` values) that can be fetched or loaded individually.
        entrypoint: The default entrypoint for endpoints.
        paging: The default pagination strategy for endpoints.
        params: Query parameters sent with every request. Endpoint parameters take precedence.
        headers: Headers sent with every request.
        auth: The authentication method.
        requests_per_second: The rate limit per source.
    """

    name: str
    endpoints: Sequence[Endpoint]
    base_url: str = ""
    sources: Sequence[str] = ()
    entrypoint: str | None = None
    paging: Paging = SinglePage()
    params: Mapping[str, Any] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)
    auth: BearerAuth | BasicAuth | None = None
    requests_per_second: float | None = None

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "endpoints", tuple(map(self._with_defaults, self.endpoints))
        )

    def _with_defaults(self, endpoint: Endpoint) -> Endpoint:
        return replace(
            endpoint,
            entrypoint=endpoint.entrypoint or self.entrypoint,
            paging=endpoint.paging or self.paging,
            params={**self.params, **endpoint.params},
        )

    def endpoint(self, name: str) -> Endpoint:
        """Return the named endpoint with the service defaults applied."""
        endpoints_by_name = {endpoint.name: endpoint for endpoint in self.endpoints}
        if name not in endpoints_by_name:
            available = ", ".join(endpoints_by_name)
            raise UnknownNameError(
                f"{self.name} has no endpoint {name!r}; available: {available}"
            )
        return endpoints_by_name[name]


@dataclass(frozen=True)
class EndpointSelection:
    """A subset of a service's endpoints, for one account or all accounts."""

    service: Service
    endpoints: Sequence[Endpoint]
    account: str | None

    @property
    def condition(self) -> str:
        """A SQL predicate that filters runs to the selected accounts."""
        return (
            "true" if self.account is None else f"source_name = {literal(self.account)}"
        )

    @property
    def shares_tables(self) -> bool:
        """Whether the service's unselected accounts or endpoints may write to the same tables."""
        unselected = [
            endpoint
            for endpoint in self.service.endpoints
            if endpoint not in self.endpoints
        ]
        return bool(
            self.account
            or _get_table_names(self.endpoints) & _get_table_names(unselected)
        )


@dataclass(frozen=True)
class Registry:
    """All services in a deployment. Services load concurrently, so they cannot share tables."""

    services: Sequence[Service]

    def __post_init__(self) -> None:
        endpoint_names = [
            endpoint.name for service in self.services for endpoint in service.endpoints
        ]
        table_names = [
            name
            for service in self.services
            for name in _get_table_names(service.endpoints)
        ]
        for names in (self.source_names, endpoint_names, table_names):
            duplicates = sorted({name for name in names if names.count(name) > 1})
            if duplicates:
                raise DeclarationError(
                    f"declared more than once: {', '.join(duplicates)}"
                )

    @property
    def source_names(self) -> list[str]:
        """All selectable source names: services and their declared accounts."""
        return [
            name
            for service in self.services
            for name in (service.name, *service.sources)
        ]

    def select(self, source: str, endpoint: str | None = None) -> EndpointSelection:
        """Resolve a service or account name, and an optional endpoint name, to a selection.

        Raises:
            UnknownNameError: If the source or endpoint is unknown. The message lists valid names.
        """
        for service in self.services:
            if source == service.name or source in service.sources:
                endpoints = (
                    (service.endpoint(endpoint),) if endpoint else service.endpoints
                )
                return EndpointSelection(
                    service, endpoints, None if source == service.name else source
                )
        available = ", ".join(self.source_names)
        raise UnknownNameError(f"there is no source {source!r}; available: {available}")


def _get_table_names(endpoints: Sequence[Endpoint]) -> set[str]:
    return {model.name for endpoint in endpoints for model in endpoint.models}
