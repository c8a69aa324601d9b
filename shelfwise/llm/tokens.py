"""Whole texts to token ids, several times faster than encoding text by text.

Both tokenizers used here (byte-level and word-end BPE) split a text into pieces
before merging, and a piece never runs past the end of a word into the white
space or punctuation behind it. So a text can be cut there, each distinct cutting
encoded once, and the ids put together again: the result equals encoding the
whole text. Cuttings of letters only, which are most, also skip the tokenizer's
normalising and splitting patterns: all it would do is lower-case them.

A text that names a special token is handed to the tokenizer whole.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.textbytes import flat, gather, items

CACHED_CUTTINGS = 250_000  # some 50 MB
TOGETHER = 2000  # cuttings encoded in one call, whose result takes several times their size

OTHER, SPACE, MARK, WORD = range(4)
KIND = np.array([SPACE if b in (10, 32) else WORD if chr(b).isalnum() and b < 128 else MARK if 32 < b < 127 else OTHER for b in range(256)], np.uint8)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, to be sent to the tasks; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


#: A-Z, a-z and, in UTF-8, the letters from U+00C0 to U+00FF.
LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b == 0xC3 or 0x80 <= b <= 0xBF and b not in (0x97, 0xB7) for b in range(256)])


class _Words:
    """Encodes words of the letters above with the tokenizer's vocabulary and merges alone."""

    def __init__(self, model):
        from tokenizers import Tokenizer, pre_tokenizers

        self.ends = model.end_of_word_suffix or ""
        # byte-level vocabularies write bytes as printable characters, those that are not as U+0100 and up
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        rest = iter(range(256, 512))
        self.letters = {b: b if b in shown else next(rest) for b in range(256)}
        if self.ends:  # such a vocabulary has lower-case words without the space in front
            self.letters |= {b: self.letters[b + 32] for b in [*range(65, 91), *range(0x80, 0x9F)]} | {32: None}
        self.letters[10] = 10
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.width = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.width[i] = len(token.removesuffix(self.ends))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of each word's ids."""
        texts = (b"\n".join(words[a : a + TOGETHER]).decode("latin-1").translate(self.letters) for a in range(0, len(words), TOGETHER))
        ids = np.concatenate([np.array(self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.uint32) for t in texts])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        if self.ends:
            sizes -= np.fromiter((w.startswith(b" ") for w in words), bool, len(words))
        last = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(sizes), side="right")
        return ids, np.diff(last, prepend=0)


class Encoder:
    """Encodes columns of texts; keeps the ids of recently met cuttings."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.words = _Words(self.tokenizer.model)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, new: pa.Array) -> None:
        data, at = flat(new)
        simple = LETTER[data]
        simple[at[:-1]] |= data[at[:-1]] == 32
        simple = np.logical_and.reduceat(simple, at[:-1])
        words, others = (items(new.filter(pa.array(x))) for x in (simple, ~simple))
        ids, lengths = [self.ids], []
        if words:
            found, sizes = self.words.encode(words)
            ids.append(found)
            lengths.append(sizes)
        if others:
            parts = (others[a : a + TOGETHER] for a in range(0, len(others), TOGETHER))
            found = [e.ids for part in parts for e in self.tokenizer.encode_batch_fast([x.decode("utf-8") for x in part], add_special_tokens=False)]
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32))
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
        self.known.update(zip(words + others, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, np.cumsum(np.concatenate(lengths)) + self.ends[-1]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (uint32) and the ``n + 1`` offsets of the texts in them."""
        texts = pc.fill_null(texts, "")
        whole = np.zeros(len(texts), bool)
        for name in self.special:
            whole |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode(texts)
        ids, rows = self._encode(pc.if_else(pa.array(whole), "", texts))
        parts = np.split(ids, rows[1:-1])
        for i in np.flatnonzero(whole):
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, rows = flat(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        cuts = _cuts(data, rows)
        at = np.append(cuts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(at), pa.py_buffer(data)]).dictionary_encode()
        distinct = items(pieces.dictionary)
        if len(self.known) > CACHED_CUTTINGS:
            self._forget()
        known = self.known
        if new := [i for i, x in enumerate(distinct) if x not in known]:
            self._learn(pieces.dictionary.take(pa.array(new)))
        which = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        lengths = self.ends[which + 1] - self.ends[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[gather(self.ends[which], lengths)], ends[np.searchsorted(cuts, rows)]


def _cuts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Row starts, and where white space follows a visible character or ASCII punctuation a letter or digit.

    Only characters of which one can be sure count: ASCII and the letters from U+00C0 to U+00FF.
    """
    kind = KIND[data]
    kind[1:][(data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)] = WORD
    cut = np.zeros(len(data), bool)
    cut[1:] = (kind[1:] == SPACE) & (kind[:-1] >= MARK) | (kind[1:] == MARK) & (kind[:-1] == WORD)
    cut[rows[rows < len(data)]] = True
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=1)
def encoder(content: str) -> Encoder:
    """One encoder for each Python worker, so that later tasks find the cuttings of earlier ones."""
    return Encoder(content)
