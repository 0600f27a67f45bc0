"""Token ids of long texts by way of their distinct words."""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterable

#: Bytes that a cache holds before it starts afresh, and those of a word's place in it; results don't depend on them.
MAX_BYTES, PLACE_BYTES = 200 << 20, 100


def packed(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class WordCache:
    """Remembers the packed ids of every word.

    Right only for words that a tokenizer treats alike wherever they stand.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = MAX_BYTES):
        self.encode, self.limit, self.known, self.bytes = encode, limit, {}, 0

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The packed ids of each text, given as a list of words."""
        if self.bytes > self.limit:
            self.known, self.bytes = {}, 0
        new = list(set().union(*texts) - self.known.keys())
        for word, ids in zip(new, self.encode(new), strict=True):
            self.known[word] = ids
            self.bytes += sys.getsizeof(word) + sys.getsizeof(ids) + PLACE_BYTES
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]
