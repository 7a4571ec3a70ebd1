"""Tests that declarations are validated at construction time and that defaults are applied."""

import json

import pytest

from shredline import (
    CursorPaging,
    Endpoint,
    Field,
    Landing,
    LookupPaging,
    Model,
    OffsetPaging,
    Registry,
    Service,
    SinglePage,
    catalog,
    fields,
)
from shredline.catalog.counted_pages import TotalCountPaging
from shredline.errors import DeclarationError, UnknownNameError
from shredline.functions.naming import snake_case
from shredline.plans import register_paging
from shredline.plans.declared import registry_from_json
from shredline.plans.paths import format_path
from tests.building import ITEM


def build_model_from_paths(*paths):
    return Model(
        "m", [Field(f"c{index}", "list", path) for index, path in enumerate(paths)]
    )


@pytest.mark.parametrize(
    ("paths", "anchor"),
    [
        (["root.id", "root.a.b"], "root"),
        (["root.a.b.c", "root.a.b.d.e"], "root.a.b"),
        (["root.a[0].x", "root.a[0].y"], "root.a[0]"),
        (["root.a[0].x", "root.a[1].x"], "root"),
        (["root.id", "root.tags[*]"], "root"),
        (["root.id", "root.days[*].temp.min"], "root.days[*]"),
        (["root.a[*].tags[*]"], "root.a[*]"),
        (["root.a[*].id", "root.a[*].x.b[*].id"], "root.a[*].x.b[*]"),
    ],
)
def test_anchor_is_derived_from_field_paths(paths, anchor):
    assert format_path(build_model_from_paths(*paths).anchor_steps) == anchor


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (lambda: Field("id", "int"), "needs a path"),
        (lambda: Field("id", "int", "root"), "needs a path"),
        (lambda: Field("id", "int", "data.id"), "must start with"),
        (lambda: Field("id", "int", "root..id"), "not well formed"),
        (lambda: Field("id", "uuid", "root.id"), "known: int"),
        (lambda: Field("id", "int", "root.ids[*]"), "must be a list"),
        (
            lambda: Field("id", "int", "root.id", key=True, optional=True),
            "cannot be optional",
        ),
        (lambda: Field("id", "int", "root.id", max_length=3), "max_length"),
        (lambda: Field("run_at", "time", "root.at"), "is taken"),
        (lambda: Field("a b", "int", "root.id"), "must be a letter"),
        (
            lambda: build_model_from_paths("root.a[*].x", "root.b[*].y"),
            "unrelated array",
        ),
        (lambda: build_model_from_paths("root.grid[*][*].x"), "array of arrays"),
        (lambda: Model("m", fields("int", "id ID")), "two columns"),
        (
            lambda: Endpoint("e", [build_model_from_paths("root.a")], Landing("t")),
            "needs a key",
        ),
        (lambda: Endpoint("e", [ITEM, ITEM], Landing("t")), "own name"),
        (
            lambda: Endpoint("e", [ITEM], Landing("t"), paging=OffsetPaging(5)),
            "request column",
        ),
        (
            lambda: Endpoint(
                "e", [ITEM], Landing("t"), paging=SinglePage(), incremental=True
            ),
            "resume",
        ),
        (lambda: OffsetPaging(0), "cannot be empty"),
        (lambda: CursorPaging("data[*].id"), "single value"),
        (lambda: CursorPaging(resume="never"), "reread"),
        (lambda: LookupPaging("SELECT 1", "https://x.example", "body"), "value_in"),
        (lambda: Registry([catalog.shop.SERVICE] * 2), "more than once"),
        (
            lambda: Registry(
                [Service(n, [Endpoint(n, [ITEM], Landing(n))]) for n in "ab"]
            ),
            "once: items",
        ),
    ],
)
def test_invalid_declarations_are_rejected(declare, complaint):
    with pytest.raises(DeclarationError, match=complaint):
        declare()


def test_names_are_converted_to_snake_case():
    names = ["supplierSKUCode", "InvoiceLineItem", "line1Total", "ID", "plain"]
    assert (
        list(map(snake_case, names))
        == "supplier_sku_code invoice_line_item line1_total id plain".split()
    )
    assert Model("InvoiceLine", ITEM.fields).stage_name == "stage_invoice_line"


def test_endpoints_override_service_defaults():
    landing = Landing("pages", "request")
    overridden = Endpoint(
        "own", [ITEM], landing, "rows", CursorPaging(), params={"lang": "de"}
    )
    defaults = {
        "entrypoint": "data",
        "paging": OffsetPaging(5),
        "params": {"lang": "en", "v": 2},
    }
    inherited, overridden = Service(
        "s", [Endpoint("plain", [ITEM], landing), overridden], **defaults
    ).endpoints
    assert (inherited.entrypoint, inherited.paging, inherited.params) == tuple(
        defaults.values()
    )
    assert (overridden.entrypoint, overridden.paging, overridden.params) == (
        "rows",
        CursorPaging(),
        {"lang": "de", "v": 2},
    )


def test_unknown_name_error_lists_available_names():
    with pytest.raises(
        UnknownNameError, match="available: forum, forum-main, .* billing-main"
    ):
        catalog.REGISTRY.select("biling")
    with pytest.raises(UnknownNameError, match="available: invoices, transactions"):
        catalog.REGISTRY.select("billing-main", "refunds")


def build_declaration_json(**overrides):
    model = {
        "name": "items",
        "fields": [{"name": "id", "type": "int", "path": "root.id", "key": True}],
    }
    endpoint = {
        "name": "e",
        "models": [model],
        "landing": {"table": "t", "request_column": "at"},
    }
    return json.dumps(
        {"services": [{"name": "s", "endpoints": [endpoint | overrides]}]}
    )


def test_json_declaration_matches_python_declaration():
    [service] = registry_from_json(
        build_declaration_json(paging={"kind": "offset", "page_size": 5})
    ).services
    model = Model("items", ITEM.fields[:1])
    assert service == Service(
        "s", [Endpoint("e", [model], Landing("t", "at"), paging=OffsetPaging(5))]
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("{", "not valid JSON"),
        ("[]", "as an object"),
        ('{"services": 3}', "expected a list"),
        (build_declaration_json(entry_point="data"), "entry_point"),
        (build_declaration_json(paging={"kind": "numbered"}), "offset, cursor"),
        (build_declaration_json(paging={"kind": "offset"}), "page_size"),
    ],
)
def test_invalid_json_declarations_raise_descriptive_errors(text, complaint):
    with pytest.raises(DeclarationError, match=complaint):
        registry_from_json(text)


def test_registered_paging_strategy_is_resolved_by_name():
    register_paging("by_total", TotalCountPaging)
    [service] = registry_from_json(
        build_declaration_json(paging={"kind": "by_total", "page_size": 5})
    ).services
    assert service.endpoints[0].paging == TotalCountPaging(5)
    with pytest.raises(DeclarationError, match="offset, cursor, .*by_total"):
        registry_from_json(build_declaration_json(paging={"kind": "by total"}))
    with pytest.raises(DeclarationError, match="is taken"):
        register_paging("offset", TotalCountPaging)
