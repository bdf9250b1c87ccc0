"""Byte-pair vocabularies read from ``tokenizers`` JSON files.

Tokens are kept as strings with one character per byte (Latin-1), so a text's
UTF-8 bytes and the vocabulary share one alphabet.
"""

from __future__ import annotations

import json
from functools import lru_cache

# White space as the split pattern's \s sees it (the Unicode White_Space property).
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in byte order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token ids, their bytes, and what each merge joins.

    ``merges`` maps a pair of ids to (rank, id of the joined token), and
    ``halves`` maps a joined token back to its pair.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        alphabet = {c: chr(b) for c, b in byte_alphabet().items()}
        ids = content["model"]["vocab"]
        self.tokens = {token_id: "".join(alphabet[c] for c in token) for token, token_id in ids.items()}
        self.symbols = {token: token_id for token_id, token in self.tokens.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        for rank, (left, right) in enumerate(content["model"]["merges"]):
            pair, joined = (ids[left], ids[right]), ids[left + right]
            self.merges[pair] = (rank, joined)
            self.halves[joined] = pair
            self.rank[joined] = rank


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in ``path``, read once per Python process."""
    return Vocabulary(path)


# At most about 100 MB of words and their ids in each Python process, and twice that with the older generation.
CACHED_WORDS = 500_000
# Longer words are computed anew each time, so that a cache's bytes are bounded by its entries.
LONGEST_CACHED = 64


class BoundedCache(dict):
    """A dict that computes missing values and holds at most twice ``limit`` entries.

    A full dict becomes the older generation; what is still asked for moves
    on from there, so frequent keys are not computed again. Of all caches in
    a process only the one in use keeps its entries: Python workers are
    reused, and a worker that goes on to another operation needs the memory.
    """

    in_use: BoundedCache | None = None

    def __init__(self, compute, limit: int = 250_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def _make_room(self, entries: int) -> None:
        if BoundedCache.in_use is not self:
            if BoundedCache.in_use is not None:
                BoundedCache.in_use.free()
            BoundedCache.in_use = self
        if self and len(self) + entries > self.limit:
            self.older = dict(self)
            self.clear()

    def free(self) -> None:
        """Forgets all entries."""
        self.clear()
        self.older = {}

    def learn(self, keys, compute_all) -> None:
        """Computes the values of all unknown ``keys`` by one call, for use right after."""
        new = [key for key in set(keys) if key not in self and key not in self.older and len(key) <= LONGEST_CACHED]
        if new:
            values = compute_all(new)
            self._make_room(len(new))
            self.update(zip(new, values))

    def __missing__(self, key):
        if len(key) > LONGEST_CACHED:
            return self.compute(key)
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self._make_room(1)
        self[key] = value
        return value
