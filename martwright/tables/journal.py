"""Small state records with atomic updates."""

import json

from martwright.locations import Location


class Journal:
    """A directory of sequentially numbered JSON files, where the latest holds the current state.

    Entries are committed by atomic rename, so readers never see a partial write. Only one writer
    at a time is supported.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._last_seen = 0
        self._cached = (0, None)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Numbers are contiguous, so no directory listing is needed."""
        step = 1
        while step:
            if self._file(self._last_seen + step).exists():
                self._last_seen += step
                step *= 2
            else:
                step //= 2
        return self._last_seen

    def entry(self, number: int) -> dict | None:
        if self._cached[0] != number:
            self._cached = (number, json.loads(self._file(number).read_text()))
        return self._cached[1]

    def latest(self) -> dict | None:
        return self.entry(self.last_number())

    def add(self, entry: dict, after: int | None = None) -> None:
        """Append an entry. If `after` is given, fail if a later entry already exists."""
        number = 1 + (self.last_number() if after is None else after)
        self.folder.unique_child("_").create(json.dumps(entry)).move_to(
            self._file(number)
        )
        self._cached = (number, entry)

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"
