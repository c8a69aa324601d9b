"""Phrases whose words occur together more often than their parts suggest.

Phrases are counted length by length, each length in one pass over the texts. A
task counts in a trie of bounded size and spills its largest subtrees as runs
sorted by phrase; runs are dealt out by the beginning of their phrases, and each
part adds up the runs it gets. A phrase can only be frequent if both phrases that are one word
shorter are, so a bitmap of the frequent ones spares most counting; a bit set by
chance costs time only, as counts stay exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.groups import stored
from shelfwise.llm.near_duplicates import powers
from shelfwise.llm.phrase_trie import PhraseTrie
from shelfwise.llm.textbytes import flat, items, record, slices

MOST_PHRASES = 1_000_000  # entries of a task's trie, some 150 MB
MOST_WORDS = 500_000  # distinct words a task knows at a time
BITS = 27  # of a bitmap position: 16 MB whatever the data

LETTER, BLANK, MARK = range(3)
KIND = np.array([BLANK if b in b" \t" else MARK if b in b".,;:!?\n\v\f\r" else LETTER for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
NO_GROUP = "und"


def words_of(texts: pa.Array, groups: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Every word of the texts, lower-cased in A-Z, a hash of it and its text's group, its text's row, and the number of the piece it is in."""
    data, rows = flat(texts)
    kind = KIND[data]
    inside = np.concatenate([[False], kind == LETTER, [False]])
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    split = rows[(rows > 0) & (rows < len(data))]
    split = split[inside[split] & inside[split + 1]]
    opens[split] = closes[split] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = LOWER[data[inside[1:-1]]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    row = np.searchsorted(rows, starts, side="right") - 1
    piece = np.cumsum(kind == MARK)[starts] + row if len(starts) else np.zeros(0, np.int64)
    up, down = powers(1 << max(20, len(letters).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * up[: len(letters)], dtype=np.uint64)])
    named = groups.dictionary_encode()
    names = np.array([xxhash.xxh3_64_intdigest(x) for x in named.dictionary.to_pylist()], np.uint64)
    starts = offsets[:-1]
    hashes = (sums[offsets[1:]] - sums[starts]) * down[starts] if len(starts) else np.zeros(0, np.uint64)
    return words, _mixed(hashes ^ names[named.indices.to_numpy()][row]), row, piece


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def positions(hashes: list[np.ndarray]) -> np.ndarray:
    """Bitmap positions of phrases from the hashes of their first, second, ... words."""
    out = np.zeros(len(hashes[0]), np.uint64)
    for h in hashes:
        out = _mixed(out * np.uint64(3) + h)
    return (out >> np.uint64(64 - BITS)).astype(np.int64)


class Vocabulary:
    """Numbers for the words of each group, in the order in which a task meets them."""

    def __init__(self):
        self.known: dict[bytes, int] = {}  # the group's number in four bytes, then the word
        self.groups: list[str] = []

    def ids(self, words: pa.Array, row: np.ndarray, groups: pa.Array) -> np.ndarray:
        coded, group = words.dictionary_encode(), groups.dictionary_encode()
        names = group.dictionary.to_pylist()
        self.groups += [x for x in names if x not in self.groups]
        both = coded.indices.to_numpy().astype(np.int64) * len(names) + group.indices.to_numpy()[row]
        held = np.flatnonzero(np.bincount(both, minlength=1))
        marks = pa.array([self.groups.index(x).to_bytes(4, "little") for x in names], pa.large_binary())
        keys = pc.binary_join_element_wise(marks.take(pa.array(held % len(names))), coded.dictionary.take(pa.array(held // len(names))), pa.scalar(b"", pa.large_binary()))
        known = self.known
        numbers = np.zeros(int(held[-1]) + 1 if len(held) else 0, np.int64)
        numbers[held] = [known.setdefault(key, len(known)) for key in items(keys)]
        return numbers[both]

    def texts(self) -> tuple[pa.Array, pa.Array]:
        """Each number's word and group."""
        group = np.frombuffer(b"".join(k[:4] for k in self.known), "<u4")
        return pa.array([k[4:] for k in self.known], pa.large_binary()), pa.array(self.groups, pa.string()).take(pa.array(group))


def _windows(hashes: np.ndarray, piece: np.ndarray, n: int, frequent: np.ndarray | None) -> np.ndarray:
    """Where phrases of ``n`` words start that may be frequent."""
    if len(piece) < n:
        return np.zeros(0, np.int64)
    whole = piece[n - 1 :] == piece[: len(piece) - n + 1]
    if frequent is not None:
        at = positions([hashes[k : len(hashes) - n + 2 + k] for k in range(n - 1)])
        held = (frequent[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
        whole &= held[:-1] & held[1:]
    return np.flatnonzero(whole)


def _tally(ids: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases among those starting at ``at``, one row of word ids each, and how often they occur."""
    key = ids[at]
    for k in range(1, n):
        if k > 1:
            _, key = np.unique(key, return_inverse=True)
        key = key << 32 | ids[at + k]
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return ids[at[first][:, None] + np.arange(n)], counts


def _runs(batches, n: int, frequent: np.ndarray | None):
    """Counts of one task's phrases of ``n`` words as sorted runs: lang, phrase, n_found."""
    trie, vocabulary = PhraseTrie(MOST_PHRASES), Vocabulary()

    def sorted_runs(everything: bool):
        texts, groups = vocabulary.texts()
        for ids, counts in trie.spill(everything):
            phrase = texts.take(pa.array(ids[:, 0]))
            for k in range(1, n):
                phrase = pc.binary_join_element_wise(phrase, texts.take(pa.array(ids[:, k])), pa.scalar(b" ", pa.large_binary()))
            group = groups.take(pa.array(ids[:, 0]))
            order = pc.sort_indices(phrase)
            for a in range(0, len(order), 1 << 16):
                some = order.slice(a, 1 << 16)
                yield record(lang=group.take(some), phrase=phrase.take(some).cast(pa.large_string()), n_found=pa.array(counts).take(some))

    for s in (s for b in batches for s in slices(b)):
        words, hashes, row, piece = words_of(s.column("text"), s.column("lang"))
        at = _windows(hashes, piece, n, frequent)
        if not len(at):
            continue
        used = np.zeros(len(words), bool)
        for k in range(n):
            used[at + k] = True
        some, ids = np.flatnonzero(used), np.zeros(len(words), np.int64)
        ids[some] = vocabulary.ids(words.take(pa.array(some)), row[some], s.column("lang"))
        phrases, counts = _tally(ids, at, n)
        trie.add(phrases.astype(">u4").view(f"V{4 * n}").reshape(-1).tolist(), counts.tolist())
        full = len(vocabulary.known) > MOST_WORDS
        if full or trie.size > trie.most:
            yield from sorted_runs(full)
        if full:
            vocabulary = Vocabulary()
    yield from sorted_runs(True)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase (lang, phrase) at its position."""

    def place(batches):
        for s in (s for b in batches for s in slices(b, "phrase")):
            _, hashes, row, _ = words_of(s.column("phrase"), s.column("lang"))
            if len(row):
                yield record(position=positions(list(hashes.reshape(s.num_rows, -1).T)))

    # Spark's bitmap buckets count positions from 1
    position = F.col("position") + 1
    buckets = phrases.select("lang", "phrase").mapInArrow(place, "position long").groupBy(F.bitmap_bucket_number(position).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    out = np.zeros((1 << BITS) // 8, np.uint8)
    for x in buckets.collect():  # 4,096 buckets at most
        bits = np.frombuffer(x["bits"], np.uint8)
        out[(x["bucket"] - 1) * len(bits) : x["bucket"] * len(bits)] = bits
    return out


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words found at least ``min_count`` times (lang, phrase, n_words, n_found), and all words of each lang (lang, n)."""
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(NO_GROUP)).alias("lang"))
    found, total, frequent = None, None, None
    for n in range(1, max_words + 1):
        sent = docs.sparkSession.sparkContext.broadcast(frequent)  # 16 MB
        runs = texts.mapInArrow(lambda b, n=n, sent=sent: _runs(b, n, sent.value), "lang string, phrase string, n_found long")
        dealt = runs.withColumn("beginning", F.substring_index("phrase", " ", 2)).repartition("lang", "beginning")
        counts = dealt.groupBy("lang", "beginning", "phrase").agg(F.sum("n_found").alias("n_found")).select("lang", "phrase", F.lit(n).alias("n_words"), "n_found")
        if n == 1:
            counts = stored(counts, "word-counts")
            total = counts.groupBy("lang").agg(F.sum("n_found").alias("n"))
        part = stored(counts.where(F.col("n_found") >= min_count), "frequent-phrases")
        found = part if found is None else found.unionByName(part)
        frequent = _bitmap(part) if n < max_words else None
        sent.destroy()
    return found, total


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, share: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each lang whose words belong together most.

    Texts are lower-cased in A-Z and cut into pieces at ``. , ; : ! ?`` and line ends, pieces
    into words at spaces and tabs. A phrase of 2 to ``max_words`` words found ``a``
    times, at least ``min_count``, is cut into two parts found ``l`` and ``r`` times; its score is the
    whole part of ``1000000 * a * a / (l * r)`` for the cut where that is least (the first such).
    A phrase is left out if a longer frequent one holds it in at least ``share`` percent of its places.

    Returns lang, rank, phrase, a, l, r, n (all words of the lang) and score, ordered by
    falling score, falling ``a``, then phrase. A null lang is ``und``; null and
    empty texts have no words. Every row counts, repeated ones too.
    """
    found, total = count_phrases(docs, max_words, min_count)
    phrases = found.where("n_words > 1").withColumnRenamed("n_found", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - n_words)"))
    part = lambda name, n: found.select("lang", F.col("phrase").alias(name), F.col("n_found").alias(n))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"cast(1000000 * {exact['a']} as decimal(26, 0)) * cast(a as decimal(12, 0)) div ({exact['l']} * {exact['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    words = phrases.where("n_words > 2").withColumn("w", F.split("phrase", " "))
    inner = words.withColumn("size", F.explode(F.expr("sequence(2, n_words - 1)"))).withColumn("at", F.explode(F.expr("sequence(1, n_words - size + 1)")))
    longest = inner.groupBy("lang", F.expr("array_join(slice(w, at, size), ' ')").alias("phrase")).agg(F.max("a").alias("within"))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(F.col("within").isNull() | (F.col("within") * 100 < F.col("a") * share))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
