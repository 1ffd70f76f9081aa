"""The one large object that a Python worker keeps from task to task.

Spark hands the same workers to one operator after another. Tokenizers with the
words they remember are worth keeping for the next task of the same operator,
but would lie beside the data of all later ones.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def kept(make: Callable[[Any], Any], definition: Hashable) -> Any:
    """``make(definition)``, made once; whatever was kept before it is dropped."""
    key = (make, definition)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(definition)
    return _kept[key]


def release() -> None:
    """Drop what is kept; for operators that need no such object."""
    if _kept:
        _kept.clear()
        trim()


def trim() -> None:
    """Give free memory back to the system; an idle worker would hold it beside the data of others."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (give_back := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        give_back(0)
