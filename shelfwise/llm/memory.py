"""Giving memory back when a task ends."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import pyarrow as pa


def returning(results: Iterator) -> Iterator:
    """Pass on ``results``, then give the memory that they took back to the system.

    A Python worker serves one task after another and would otherwise keep the most that
    any of them needed, beside the other workers and the JVM of its executor.
    """
    yield from results
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
