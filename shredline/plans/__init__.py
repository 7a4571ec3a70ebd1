"""Load plans define the data to read, its pagination and the target tables.

All plan objects are immutable, are validated on construction and do not require a SparkSession.
"""

from shredline.plans.endpoint import Endpoint, Landing
from shredline.plans.model import Field, Model, fields
from shredline.plans.paging import (
    ChainPaging,
    CursorPaging,
    LookupPaging,
    NextUrlPaging,
    OffsetPaging,
    Paging,
    PagingRule,
    SinglePage,
    register_paging,
)
from shredline.plans.service import BasicAuth, BearerAuth, Registry, Service

__all__ = [
    "BasicAuth",
    "BearerAuth",
    "ChainPaging",
    "CursorPaging",
    "Endpoint",
    "Field",
    "Landing",
    "LookupPaging",
    "Model",
    "NextUrlPaging",
    "OffsetPaging",
    "Paging",
    "PagingRule",
    "Registry",
    "Service",
    "SinglePage",
    "fields",
    "register_paging",
]
