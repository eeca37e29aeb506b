"""What a Python worker keeps from task to task: one object at a time.

Workers outlive the tasks of a stage, so whatever an operator remembers there would otherwise
stay beside the memory that the next operator needs.  So would freed memory, which allocators
keep for their own process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_kept: dict[tuple, object] = {}


def kept(make: Callable[..., T], *args) -> T:
    """``make(*args)``, made once; the object kept before is let go."""
    key = (make, args)
    if key not in _kept:
        forget()
        _kept[key] = make(*args)
    return _kept[key]


def forget() -> None:
    """Let go of the object that is kept."""
    _kept.clear()


def give_back() -> None:
    """Return freed memory to the system, for other workers and the executor itself."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
        trim(0)
