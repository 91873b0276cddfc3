"""Memory of the Python workers, which outlive their tasks.

Spark keeps a worker for the next task, and what its last one has freed often
stays with the process. Where several stages follow each other, their peaks so
add up on an executor although none needs much by itself.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def give_back() -> None:
    """Returns freed memory to the system, as far as the platform can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function over the batches of a partition, that leaves no memory behind."""

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        give_back()

    return run
