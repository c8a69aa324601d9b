"""A cuckoo filter: membership of keys in two bytes each, with deletion."""

from __future__ import annotations

import numpy as np

SLOTS, KICKS = 4, 200


class CuckooFilter:
    """Holds 16-byte keys that are already hashed.

    Lookups have no false negatives and about one false positive in 8,000. A key
    that finds no place after ``KICKS`` moves is kept whole in ``stash``.
    """

    def __init__(self, table: np.ndarray, stash: set[bytes] | None = None):
        self.table, self.stash = table, stash or set()
        self.mask = len(table) - 1

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """Empty, with room for twice ``n`` keys."""
        return cls(np.zeros((1 << max(4, (2 * n // SLOTS).bit_length()), SLOTS), np.uint16))

    def room_for(self, n: int) -> bool:
        """Whether ``n`` more keys find places without many moves."""
        return np.count_nonzero(self.table) + n <= 0.9 * self.table.size

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints (never 0) and both buckets of an (n, 2) array of uint64."""
        print_ = (keys[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
        print_[print_ == 0] = 1
        first = (keys[:, 0] & np.uint64(self.mask)).astype(np.int64)
        return print_, first, self._other(first, print_)

    def _other(self, bucket, print_):
        return bucket ^ ((print_.astype(np.int64) * 0x5BD1E995 >> 8) & self.mask)

    def add(self, keys: list[bytes]) -> None:
        for key, mark, a, b in zip(keys, *self._places(_numbers(keys)), strict=True):
            for at in (a, b):
                if len(free := np.flatnonzero(self.table[at] == 0)):
                    self.table[at, free[0]] = mark
                    break
            else:
                self._kick(key, mark, b)

    def _kick(self, key: bytes, mark: np.uint16, at: int) -> None:
        moves = []
        for k in range(KICKS):
            slot = k % SLOTS
            moves.append((at, slot, self.table[at, slot]))
            mark, self.table[at, slot] = self.table[at, slot], mark
            at = int(self._other(np.int64(at), mark))
            if len(free := np.flatnonzero(self.table[at] == 0)):
                self.table[at, free[0]] = mark
                return
        for at, slot, old in reversed(moves):
            self.table[at, slot] = old
        self.stash.add(key)

    def remove(self, keys: list[bytes]) -> None:
        """Take out keys that were added."""
        for key, mark, a, b in zip(keys, *self._places(_numbers(keys)), strict=True):
            if key in self.stash:
                self.stash.remove(key)
                continue
            for at in (a, b):
                if len(found := np.flatnonzero(self.table[at] == mark)):
                    self.table[at, found[0]] = 0
                    break

    def has(self, keys: list[bytes]) -> np.ndarray:
        mark, a, b = self._places(_numbers(keys))
        found = (self.table[a] == mark[:, None]).any(axis=1) | (self.table[b] == mark[:, None]).any(axis=1)
        return found | np.array([k in self.stash for k in keys], bool) if self.stash else found

    def dump(self) -> tuple[bytes, list[bytes]]:
        return self.table.tobytes(), sorted(self.stash)

    @classmethod
    def load(cls, table: bytes, stash: list[bytes]) -> CuckooFilter:
        return cls(np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy(), set(stash))


def _numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
