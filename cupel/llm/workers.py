"""Reduce the memory footprint of idle Python workers.

Spark reuses workers in rotation, and allocators retain freed memory. Without an explicit release, every worker on an
executor would stay at the peak memory usage of its largest task.
"""

from __future__ import annotations

import ctypes
import sys
import weakref
from collections.abc import Callable

import pyarrow as pa


def release_memory() -> None:
    """Release this process's freed memory to the operating system, where its allocators support it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


class MemoryReleasingTask:
    """Task function wrapper that releases memory once, when it is garbage collected at the end of the task."""

    def __init__(self, func: Callable):
        self.work, self.release = func, None

    def __call__(self, *args):
        self.release = self.release or weakref.finalize(self, release_memory)
        return self.work(*args)
