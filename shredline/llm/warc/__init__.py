"""Read and write web archives packaged as ZIP files with the WACZ layout.

A package stores WARC files under ``archive/`` and their CDXJ indexes under ``indexes/``. The ZIP
entries are stored uncompressed, and each record is a separate gzip member. Records can therefore be
read by byte range, so any number of tasks can read the same package without extracting it.

Tasks open packages through ``pyarrow.fs``, so packages must be on storage it supports: a mounted
file system, HDFS or an object store.
"""

from shredline.llm.warc.reading import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from shredline.llm.warc.writing import write_packages

__all__ = [
    "list_packages",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_packages",
]
