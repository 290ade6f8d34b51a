"""Memory of Python workers, which live on between tasks and stages."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa


def give_back() -> None:
    """Return memory that is free but still held to the operating system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def giving_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; memory goes back once a task has had its last one."""
    yield from batches
    give_back()
