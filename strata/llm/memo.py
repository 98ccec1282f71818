"""A bounded memory of results per word."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Works out a missing value once. Past ``most`` entries it starts afresh, so a worker's memory stays bounded."""

    def __init__(self, make: Callable, most: int = 600_000) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key: object) -> object:
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value
