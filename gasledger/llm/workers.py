"""Memory of Python workers.

A worker outlives its tasks, and its allocators keep what they have freed for
later. With the workers of a whole pipeline that can be more than the work itself
needs, in memory that an executor's other work may be short of.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def give_back() -> None:
    """Return memory that this process holds but does not use to the system."""
    pa.default_memory_pool().release_unused()
    # Only some C libraries have this; the others decide on their own.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over batches that gives memory back after each batch and at its end."""
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        for batch in task(batches):
            yield batch
            del batch
            give_back()
        give_back()

    return run
