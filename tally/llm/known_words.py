"""Encoded words that a worker keeps, within a fixed room.

Texts of a large corpus hold ever new words, most of them rare, and some of
great length.  Words are kept in two generations: when the newer one has taken half of
the room, it becomes the older one and what was left of that goes.  A word in
use moves to the newer one, so frequent words stay.
"""

from __future__ import annotations

from collections.abc import Iterable

ROOM = 96 << 20
# A dictionary's own bytes for each entry, about.
ENTRY = 48


class KnownWords:
    def __init__(self, room: int = ROOM):
        self.room, self.used = room, 0
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, words: set[str]) -> set[str]:
        """Those of ``words`` that are to be encoded and added; all others can be
        looked up in ``newer`` until the next call."""
        if self.used > self.room // 2:
            self.older, self.newer, self.used = self.newer, {}, 0
        words = words.difference(self.newer)
        again = self.older.keys() & words
        self.add(again, [self.older.pop(w) for w in again])
        return words - again

    def add(self, words: Iterable[str], encoded: list[bytes]) -> None:
        """Keep the words with what they are encoded to."""
        words = list(words)
        self.newer.update(zip(words, encoded))
        self.used += sum(map(str.__sizeof__, words)) + sum(map(bytes.__sizeof__, encoded)) + ENTRY * len(words)
