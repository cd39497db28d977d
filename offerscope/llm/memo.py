"""A bounded per-worker cache for results that repeat from word to word."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

LIMIT = 24 << 20
ENTRY = 100  # bytes that a dictionary keeps for each entry beside its key and value


class Memo(dict):
    """``memo[key]`` computes a missing value once; a memo that would pass ``limit`` bytes starts afresh."""

    def __init__(self, compute: Callable | None = None, limit: int = LIMIT):
        super().__init__()
        self.compute, self.limit, self.bytes = compute, limit, 0

    def keep(self, key, value) -> None:
        self.bytes += sys.getsizeof(key) + sys.getsizeof(value) + ENTRY
        if self.bytes > self.limit:
            self.clear()
            self.bytes = sys.getsizeof(key) + sys.getsizeof(value) + ENTRY
        if self.bytes <= self.limit:
            self[key] = value
        else:
            self.bytes = 0

    def __missing__(self, key):
        value = self.compute(key)
        self.keep(key, value)
        return value


def per_worker(name: str, make: Callable):
    """The object called ``name`` in this Python process, made on first use.

    Functions reach a worker anew with every task, the process stays: what is
    kept here (a loaded vocabulary, a memo) serves the tasks that follow.
    """
    kept = sys.modules.setdefault("offerscope_worker_state", types.ModuleType("offerscope_worker_state"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)
