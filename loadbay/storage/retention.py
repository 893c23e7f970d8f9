"""Cleanup of replaced data files, limited to files written by the current application."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import cache

from loadbay.storage.location import Location


class WrittenFileRegistry:
    """Tracks the data files this application wrote to one table, by their unique Spark file names.

    The registry is in-memory only, so files from other runs or tools are never deleted.
    """

    def __init__(self) -> None:
        self._live: set[str] = set()
        self._replaced: deque[list[Location]] = deque()

    def note_written(self, files: Iterable[Location]) -> None:
        self._live.update(file.name for file in files)

    def note_replaced(self, files: Iterable[Location], retained_loads: int) -> None:
        """Record the files a load replaced; delete those beyond the last ``retained_loads``."""
        owned_files = [file for file in files if file.name in self._live]
        self._live.difference_update(file.name for file in owned_files)
        self._replaced.append(owned_files)
        while len(self._replaced) > retained_loads:
            for file in self._replaced.popleft():
                file.remove_file()


@cache
def own_files(application_id: str, table_uri: str) -> WrittenFileRegistry:
    return WrittenFileRegistry()
