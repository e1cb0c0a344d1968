"""An append-only log of numbered JSON files for persisting metadata without a metastore."""

from bisect import bisect_left
from collections.abc import Callable
from typing import Any

from quayside.storage import SharedPath

_ENTRIES_PER_FOLDER = 10_000


def find_last_index(get_path: Callable[[int], SharedPath]) -> int:
    """Return the highest index whose path exists, or -1. Indexes must be contiguous from 0.

    Uses exponential search because streaming queries create too many paths to list.
    """
    upper_bound = 1
    while get_path(upper_bound - 1).exists():
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda index: not get_path(index).exists(),
        )
        - 1
    )


class Journal:
    """A log with contiguous sequence numbers from 0. If two writers use the same number, the second fails."""

    def __init__(self, folder: SharedPath):
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest sequence number, or -1 if the journal is empty."""
        return find_last_index(self._file)

    def read(self, sequence_number: int) -> dict[str, Any]:
        return self._file(sequence_number).read_json()

    def write(self, sequence_number: int, entry: dict[str, Any]) -> None:
        self._file(sequence_number).create_json(entry)

    def _file(self, sequence_number: int) -> SharedPath:
        return (
            self._folder
            / str(sequence_number // _ENTRIES_PER_FOLDER)
            / f"{sequence_number}.json"
        )
