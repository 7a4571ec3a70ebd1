"""Services declared as JSON, so that a new endpoint needs no new code.

The keys of each object are the attributes of the class that it declares. ``paging`` and ``auth``
also have a ``kind``. See ``shredline/catalog/receivables.json`` for an example.
"""

import json
from collections.abc import Callable, Mapping
from typing import Any

from shredline.errors import DeclarationError
from shredline.plans.endpoint import Endpoint, Landing
from shredline.plans.model import Field, Model
from shredline.plans.paging import PAGING_KINDS, Paging
from shredline.plans.service import BasicAuth, BearerAuth, Registry, Service

Parser = Callable[[Any], Any]


def registry_from_json(text: str) -> Registry:
    """The registry declared by a JSON object with a list of ``services``."""
    try:
        declared = json.loads(text)
    except json.JSONDecodeError as error:
        raise DeclarationError(f"the declaration is not valid JSON: {error}") from error
    return _REGISTRY_PARSER(declared)


def parse_paging(declared: Mapping[str, Any]) -> Paging:
    """The paging of a registered ``kind`` with its settings."""
    return _PAGING_PARSER(declared)


def _object_parser(kind: type, **nested: Parser) -> Parser:
    def read(declared: Any) -> Any:
        if not isinstance(declared, Mapping):
            raise DeclarationError(
                f"{kind.__name__} must be declared as an object: {declared!r}"
            )
        arguments = {
            key: nested[key](value) if key in nested else value
            for key, value in declared.items()
            if value is not None
        }
        try:
            return kind(**arguments)
        except TypeError as error:
            raise DeclarationError(
                f"bad declaration of {kind.__name__}: {error}"
            ) from error

    return read


def _list_parser(read_item: Parser) -> Parser:
    def read(declared: Any) -> list[Any]:
        if not isinstance(declared, list):
            raise DeclarationError(f"expected a list, not {declared!r}")
        return [read_item(item) for item in declared]

    return read


def _tagged_union_parser(kinds: Mapping[str, type]) -> Parser:
    def read(declared: Any) -> Any:
        settings = dict(declared) if isinstance(declared, Mapping) else {}
        kind = settings.pop("kind", None)
        if kind not in kinds:
            raise DeclarationError(
                f"{declared!r} needs one of these kinds: {', '.join(kinds)}"
            )
        return _object_parser(kinds[kind])(settings)

    return read


_PAGING_PARSER = _tagged_union_parser(PAGING_KINDS)
_AUTH_PARSER = _tagged_union_parser({"bearer": BearerAuth, "basic": BasicAuth})
_MODEL_PARSER = _object_parser(Model, fields=_list_parser(_object_parser(Field)))
_ENDPOINT_PARSER = _object_parser(
    Endpoint,
    models=_list_parser(_MODEL_PARSER),
    landing=_object_parser(Landing),
    paging=_PAGING_PARSER,
)
_SERVICE_PARSER = _object_parser(
    Service,
    endpoints=_list_parser(_ENDPOINT_PARSER),
    paging=_PAGING_PARSER,
    auth=_AUTH_PARSER,
)
_REGISTRY_PARSER = _object_parser(Registry, services=_list_parser(_SERVICE_PARSER))
