"""Batch loading: read, stage, audit, publish and commit all landed runs at once."""

from shredline.loading.load import Load, LoadReport, load_backlog
from shredline.loading.reading import Backlog
from shredline.loading.runner import Summary, load_all, load_source

__all__ = [
    "Backlog",
    "Load",
    "LoadReport",
    "Summary",
    "load_all",
    "load_backlog",
    "load_source",
]
