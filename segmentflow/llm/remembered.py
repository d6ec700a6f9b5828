"""A bounded memory of computed values."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Computes a value when a key is first looked up and keeps about ``size`` to twice as many.

    A full memory becomes the older generation; what is looked up again moves
    into the new one and the rest is forgotten with the next change. Long
    strings are rare and large, so they aren't kept.
    """

    LONGEST = 64

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        if isinstance(key, str) and len(key) > self.LONGEST:
            return self.compute(key)
        value = self.older.get(key)
        return self.keep(key, self.compute(key) if value is None else value)

    def keep(self, key, value):
        """Remember a value that was computed elsewhere."""
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
