"""Near duplicates: a similarity join on word n-grams with MinHash banding.

Texts with the same n-grams are collapsed first. Signatures are cut into bands,
and texts that agree in a band are compared on their full n-gram sets. A pair is
compared in the first band in which it agrees, so links are counted once without
ever being listed. Buckets that are too large for one task are split into blocks,
every two of which meet in a task of their own, so no pair is left out.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import attach, components, stored
from shelfwise.llm.textbytes import binary_column, flat, gather, record, slices

NGRAM, SIMILARITY, RECALL = 5, 0.8, 0.9999
MOST_HASHES = 100
BLOCK_TEXTS, BLOCK_NGRAMS = 400, 1_000_000
SLICE = 1 << 20

#: a-z, digits and every byte of a character above U+007F make words; A-Z count as a-z.
WORD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
BASE = 0x9E3779B97F4A7C15


def bands_for(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with this probability: the most selective within ``most`` hashes."""
    options = [(math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows) for rows in range(1, 17)]
    return max((b, r) for b, r in options if b * r <= most and b > 0) if similarity < 1 else (1, 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    powers = [np.full(n, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
    return tuple(np.cumprod(p, dtype=np.uint64) for p in powers)


def ngrams(texts: pa.Array, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text end to end, and their offsets. A text of fewer words has one n-gram, one without words none."""
    data, rows = flat(texts)
    letters = WORD[data]
    size = 1 << max(20, len(data).bit_length())
    up, down = (p[: len(data)] for p in powers(size))
    inside = np.concatenate([[False], letters > 0, [False]])
    # word borders: where letters begin or end, and at every row start
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    split = rows[(rows > 0) & (rows < len(data))]
    split = split[inside[split] & inside[split + 1]]
    opens[split] = closes[split] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters.astype(np.uint64) * up, dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * down[starts])
    firsts = np.searchsorted(starts, rows)
    counts = np.diff(firsts)
    grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = gather(firsts[:-1], grams)
    left = np.repeat(np.minimum(counts, n), grams)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    for k in range(n):
        out = np.where(left > k, (out ^ padded[at + k]) * np.uint64(BASE) + np.uint64(k + 1), out)
    return _mixed(out), np.concatenate([[0], np.cumsum(grams)])


def _keys(grams: np.ndarray, at: np.ndarray) -> pa.Array:
    """A 128-bit key of each text's n-grams; zero for none."""
    key, some = np.zeros((len(at) - 1, 2), np.uint64), np.flatnonzero(np.diff(at))
    if len(some):
        key[some, 0], key[some, 1] = np.add.reduceat(_mixed(grams), at[some]), np.add.reduceat(_mixed(grams ^ np.uint64(BASE)), at[some])
    return binary_column(key.reshape(-1), np.arange(len(at)) * 2)


def _signed(batches, bands: int, rows: int):
    """doc_id, a 128-bit key of the n-grams, their number and the band hashes, for every text."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, np.uint32)
    for batch in batches:
        for s in slices(batch, limit=SLICE):
            grams, at = ngrams(s.column("text"))
            some = np.flatnonzero(np.diff(at))
            hashes = np.zeros((s.num_rows, bands), np.uint64)
            if len(some):
                short = (grams >> np.uint64(32)).astype(np.uint32)
                for k in range(bands * rows):
                    least = np.minimum.reduceat(short * factors[k] + shifts[k], at[some])
                    hashes[some, k // rows] = _mixed(hashes[some, k // rows] + least + np.uint64(k + 1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(s.num_rows + 1) * bands, pa.int32()), pa.array(hashes.reshape(-1).view(np.int64)))
            yield record(doc_id=s.column("doc_id"), copy=_keys(grams, at), n=np.diff(at), bands=lists)


def _sets(batches):
    """The key and the sorted distinct n-grams of every text."""
    for batch in batches:
        for s in slices(batch, limit=SLICE):
            grams, at = ngrams(s.column("text"))
            sets = [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield record(copy=_keys(grams, at), grams=binary_column(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])))


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Which two of some sorted sets have a Jaccard similarity of at least ``least``."""
    sizes = np.array([len(x) for x in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, gram, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(held > 1)
    place = np.full(len(held), -1)
    place[shared] = np.arange(len(shared))
    column, both = place[gram], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0) :]
    for start in range(0, len(shared), 4096):
        a, b = np.searchsorted(column[order], [start, start + 4096])
        part = np.zeros((len(sets), min(4096, len(shared) - start)), np.float32)
        part[owner[order[a:b]], column[order[a:b]] - start] = 1
        both += part @ part.T
    return both >= np.float32(least) * (sizes[:, None] + sizes[None, :] - both) - 1e-3


def _linked(members: list[dict], band: int, crossing: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each member's number of linked documents and the first member of its connected group, over pairs that first agree in ``band``."""
    links = similar([np.frombuffer(m["grams"], np.uint64) for m in members], least)
    bands = np.array([m["bands"] for m in members])
    for k in range(band):
        links &= bands[:, k][:, None] != bands[:, k][None, :]
    if crossing:
        block = np.array([m["block"] for m in members])
        links &= block[:, None] != block[None, :]
    np.fill_diagonal(links, False)
    root = np.arange(len(members))
    while True:
        low = np.minimum(root, np.where(links, root[None, :], len(members)).min(axis=1))
        low = low[low]
        if (low == root).all():
            return links @ np.array([m["n_copies"] for m in members], np.int64), root
        root = low


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Every document's class of near duplicates and its number of links.

    Documents are linked when the Jaccard similarity of their sets of five-word
    n-grams is at least ``similarity``; a pair just that similar is found with
    probability ``recall``, closer ones almost surely. Returns doc_id, class_id (the
    smallest doc_id connected to the document by links) and n_links (other
    documents linked to it, copies included). Texts without words (null, empty)
    link to nothing. Rows count each by their own text, also if they share a doc_id or
    have none; a class of rows without any doc_id has a null class_id.
    """
    bands, rows = bands_for(similarity, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(lambda b: _signed(b, bands, rows), "doc_id long, copy binary, n long, bands array<long>"), "signatures")
    copies = signed.where("n > 0").groupBy("copy").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    copies = stored(copies.withColumn("rep", F.monotonically_increasing_id()), "copies")  # written, so the numbers stay
    members = copies.select("rep", "n", F.posexplode("bands").alias("band", "bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum("n").alias("grams"), F.min("band").alias("band"), F.bit_xor(F.xxhash64("rep")).alias("who")).where("size > 1")
    # tight groups meet in many bands; of buckets with the same members, the first band's is enough
    buckets = stored(sizes.groupBy("size", "who").agg(F.min(F.struct("band", "bucket", "grams")).alias("b")).select("b.*", "size"), "buckets")
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK_TEXTS), F.ceil(F.col("grams") / BLOCK_NGRAMS)).cast("int")
    met = attach(stored(members.select("rep", "bucket"), "members"), buckets.select("bucket", "band", "size", blocks.alias("blocks")), "bucket", "size").where("size is not null")
    met = stored(met.withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int")), "meetings")
    wanted = copies.join(met.select("rep").distinct(), "rep", "left_semi").select("copy", "first_id", "rep", "n_copies", "bands")
    ids = wanted.select("first_id").distinct().hint("shuffle_hash")
    # another text may have the same doc_id, so the sets find their place by the key of their text
    sets = texts.join(ids, texts["doc_id"].eqNullSafe(ids["first_id"]), "left_semi").select("text").mapInArrow(_sets, "copy binary, grams binary").dropDuplicates(["copy"])
    facts = stored(wanted.select("copy", "rep", "n_copies", "bands").join(sets, "copy").drop("copy"), "ngram-sets")
    pairs = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(facts, "rep")
    task = ["bucket", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    tasks = pairs.groupBy(*task).agg(F.collect_list(F.struct("rep", "n_copies", "block", "bands", "grams")).alias("members"))  # bounded by two blocks

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                x = {c: batch.column(c)[i].as_py() for c in ("band", "low", "high", "members")}
                n, root = _linked(x["members"], x["band"], x["low"] != x["high"], similarity)
                some, reps = np.flatnonzero(n), np.array([m["rep"] for m in x["members"]])
                yield record(rep=reps[some], root=reps[root[some]], n_links=n[some])

    links = stored(tasks.mapInArrow(compare, "rep long, root long, n_links long"), "links")
    classes = components(links.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    known = copies.select("copy", "rep", "first_id", "n_copies").join(links.groupBy("rep").agg(F.sum("n_links").alias("n_links")), "rep", "left").join(classes, "rep", "left")
    known = stored(known.withColumn("root", F.coalesce("root", "rep")), "classes")
    firsts = known.groupBy("root").agg(F.min("first_id").alias("class_id"), F.count("*").alias("n_texts"))
    out = attach(signed.where("n > 0").select("doc_id", "copy"), stored(attach(known, stored(firsts, "firsts"), "root", "n_texts"), "classes"), "copy", "n_copies")
    alone = signed.where("n = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return out.select("doc_id", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links")).unionByName(alone)
