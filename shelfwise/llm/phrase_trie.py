"""Phrase counts in bounded memory: a trie over word ids with hash tables at its leaves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BURST = 1 << 14  # entries at which a hash table is split by its next word
WORD_BYTES = 4


class Node(dict):
    """A branching point: the next word's id to a further node or a hash table."""


def _size(node: dict) -> int:
    return sum(map(_size, node.values())) + len(node) if type(node) is Node else len(node)


class _Taken:
    """Phrases taken out of a trie: for each length of beginning, the beginnings, how many phrases share each, their rests and counts."""

    def __init__(self):
        self.parts: dict[int, tuple[list, list, list, list]] = {}

    def add(self, node: dict, beginning: bytes) -> None:
        if type(node) is Node:
            for word, below in node.items():
                self.add(below, beginning + word)
        else:
            beginnings, sizes, rests, counts = self.parts.setdefault(len(beginning), ([], [], [], []))
            beginnings.append(beginning)
            sizes.append(len(node))
            rests.extend(node)
            counts.extend(node.values())

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for length, (beginnings, sizes, rests, counts) in self.parts.items():
            if not rests:
                continue
            rest = np.frombuffer(b"".join(rests), ">u4").reshape(len(rests), -1).astype(np.int64)
            if length:
                start = np.frombuffer(b"".join(beginnings), ">u4").reshape(len(sizes), -1).astype(np.int64)
                rest = np.concatenate([np.repeat(start, sizes, axis=0), rest], axis=1)
            yield rest, np.array(counts, np.int64)


class PhraseTrie:
    """Counts phrases of word ids (four bytes each, big-endian).

    All phrases start in one hash table. A table that grows beyond ``BURST`` entries
    becomes a node with one table for each next word, so frequent beginnings get
    tables of their own and their phrases are kept without them.
    """

    def __init__(self, most: int):
        self.most = most
        self.top, self.size = {}, 0

    def add(self, phrases: list[bytes], counts: list[int]) -> None:
        new = 0
        for phrase, count in zip(phrases, counts, strict=True):
            above, word, node, at = None, b"", self.top, 0
            while type(node) is Node:
                above, word = node, phrase[at : at + WORD_BYTES]
                at += WORD_BYTES
                node = above.get(word)
                if node is None:
                    node = above[word] = {}
                    new += 1
            rest = phrase[at:]
            if (old := node.get(rest)) is not None:
                node[rest] = old + count
                continue
            node[rest] = count
            new += 1
            if len(node) > BURST and len(rest) > WORD_BYTES:
                split = Node()
                for key, n in node.items():
                    split.setdefault(key[:WORD_BYTES], {})[key[WORD_BYTES:]] = n
                new += len(split)
                if above is None:
                    self.top = split
                else:
                    above[word] = split
        self.size += new

    def spill(self, everything: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees until half of the room is free, or ``everything``: word ids (one row for each phrase) and counts."""
        taken, room = _Taken(), self.most // 2
        if type(self.top) is Node and not everything:
            sizes = sorted(((_size(node) + 1, word) for word, node in self.top.items()), reverse=True)
            for size, word in sizes:
                if self.size <= room:
                    break
                taken.add(self.top.pop(word), word)
                self.size -= size
        else:
            taken.add(self.top, b"")
            self.top, self.size = {}, 0
        yield from taken.runs()
