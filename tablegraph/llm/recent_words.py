"""What a worker remembers of the words it has met, within bounds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


class RecentWords:
    """Values of words, half of them from before the last clearing.

    When the newer half is full it becomes the older one, and what that held is forgotten,
    except for the words met again since.  Frequent words thus stay.
    """

    def __init__(self, most: int):
        self.half = most // 2
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def find(self, words: Iterable[str]) -> list[bytes | None]:
        """The value of each word; None for those that ``unknown`` must look into."""
        return list(map(self.newer.get, words))

    def unknown(self, words: Iterable[str]) -> list[str]:
        """The words that were never met or are forgotten; ``find`` then has the value of all others."""
        newer, older, unknown = self.newer, self.older, []
        for word in set(words):
            if word not in newer:
                if word in older:
                    newer[word] = older[word]
                else:
                    unknown.append(word)
        return unknown

    def learn(self, values: Mapping[str, bytes]) -> None:
        self.newer.update(values)

    def make_room(self) -> None:
        """Forget the older half if the newer one is full."""
        if len(self.newer) >= self.half:
            self.older, self.newer = self.newer, {}
