"""Shredline: load landed JSON responses into validated, audited, change-tracked tables on Spark."""

import sys

from pyspark import cloudpickle

from shredline.loading import Backlog, Load, load_all, load_backlog, load_source
from shredline.plans import (
    BasicAuth,
    BearerAuth,
    CursorPaging,
    Endpoint,
    Field,
    Landing,
    LookupPaging,
    Model,
    NextUrlPaging,
    OffsetPaging,
    PagingRule,
    Registry,
    Service,
    SinglePage,
    fields,
    register_paging,
)
from shredline.session import build_session
from shredline.sinks.warehouse import Warehouse
from shredline.sources.landing import LandingZone

# Pickle the few functions that run in Python workers by value, so that executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Backlog",
    "BasicAuth",
    "BearerAuth",
    "CursorPaging",
    "Endpoint",
    "Field",
    "Landing",
    "LandingZone",
    "Load",
    "LookupPaging",
    "Model",
    "NextUrlPaging",
    "OffsetPaging",
    "PagingRule",
    "Registry",
    "Service",
    "SinglePage",
    "Warehouse",
    "build_session",
    "fields",
    "load_all",
    "load_backlog",
    "load_source",
    "register_paging",
]
