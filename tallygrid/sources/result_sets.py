"""Numbered result sets: every run writes to a new ``<prefix>-<n>/value-counts`` collection."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import count

from tallygrid.sources.collection import Store
from tallygrid.sources.files import Folder, safe_name

RESULT_PREFIX = "passenger-results"
RESULT_TYPE = "value-counts"
RESULT_NUMBER_PATTERN = "([1-9][0-9]{0,17})"


@dataclass(frozen=True)
class ResultSets:
    store: Store
    prefix: str = RESULT_PREFIX

    def name(self, number: int) -> str:
        return f"{self.prefix}-{number}/{RESULT_TYPE}"

    def numbers(self) -> list[int]:
        pattern = re.compile(f"{re.escape(self.prefix)}-{RESULT_NUMBER_PATTERN}")
        matches = map(pattern.fullmatch, self._root().names())
        return sorted(int(match[1]) for match in matches if match)

    def claim(self, owner: str) -> str:
        """Return the result set name for ``owner``, reserving the next number on the first call.

        The next number is the current maximum plus one. Gaps left by deleted sets are not reused,
        so they cannot cause two runs to share a number.
        """
        root = self._root()
        reservation_file = f"_{self.prefix}-owners/{safe_name(owner)}.json"
        if not root.has(reservation_file):
            number = max(self.numbers(), default=0)
            # The owner already holds the highest number if it stopped just before writing its reservation file.
            if not (
                root.has(self._claim_file(number))
                and root.read_json(self._claim_file(number)) == owner
            ):
                number = next(
                    n
                    for n in count(number + 1)
                    if root.publish_json(self._claim_file(n), owner)
                )
            root.publish_json(reservation_file, number)
        return self.name(root.read_json(reservation_file))

    def _claim_file(self, number: int) -> str:
        return f"{self.prefix}-{number}/_owner.json"

    def _root(self) -> Folder:
        return Folder(self.store.spark, self.store.root)
