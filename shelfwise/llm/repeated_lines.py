"""Remove lines that many documents repeat, incrementally and reversibly.

The exact tables are ``holdings`` (which document holds which line) and
``counts`` (documents per line, and the last of them). Lines that reach the
threshold are also kept in cuckoo filters, one per shard of the line hashes:
they let a scan of the texts pick out the few lines worth an exact lookup, and
unlike other filters they forget a line again when documents are deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.cuckoo import CuckooFilter
from shelfwise.llm.groups import attach, stored
from shelfwise.llm.textbytes import items, map_slices, record

SHARD_KEYS = 250_000  # repeated lines in each filter, about 1 MB
FILTER_BYTES = 64 << 20  # filters sent to the tasks at a time
FILTERS = "shard int, slots binary, stash array<binary>, full boolean"


@dataclass
class LineIndex:
    holdings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """For each line the hash of what is left after trimming white space and lower-casing A-Z; None if that is too short."""
    out: list[bytes | None] = []
    for line in text.split(b"\n"):
        line = line.strip().lower()
        long = len(line) >= min_chars and (line.isascii() or len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        out.append(xxhash.xxh3_128_digest(line) if long else None)
    return out


def _held(docs: DataFrame, min_chars: int, keep: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch) -> DataFrame:
    """(key, doc_id) once for each line of a document, as far as ``keep`` keeps them."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, owners = [], []
        for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            own = set(line_keys(text or b"", min_chars)) - {None}
            keys += own
            owners += [i] * len(own)
        return keep(record(key=pa.array(keys, pa.binary()), doc_id=batch.column("doc_id").take(pa.array(owners, pa.int64()))))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), find, f"key binary, doc_id {id_type}")


def _shards_of(keys: list[bytes], shards: int) -> np.ndarray:
    """The last four bytes of each key modulo the number of shards."""
    return np.frombuffer(b"".join(k[12:] for k in keys), ">u4") % shards


class _Known:
    """Keeps the lines that some filters know; each task loads the filters once."""

    def __init__(self, sent: Broadcast, shards: int):
        self.sent, self.shards, self.loaded = sent, shards, None

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if self.loaded is None:
            self.loaded = {k: CuckooFilter.load(*f) for k, f in self.sent.value.items()}
        keys = items(batch.column("key"))
        if not keys:
            return batch
        shard, maybe = _shards_of(keys, self.shards), np.zeros(len(keys), bool)
        for k in np.unique(shard).tolist():
            if k in self.loaded:
                at = np.flatnonzero(shard == k)
                maybe[at] = self.loaded[k].has([keys[i] for i in at])
        return batch.filter(pa.array(maybe))


def _maybe_repeated(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Lines (key, doc_id) of the documents that the filters know, with few others.

    Filters go to the tasks in groups of bounded size, one pass for each group; with several,
    the passes are over the lines' keys and not over the texts.
    """
    groups, size = [[]], 0
    for x in index.filters.select("shard", (F.length("slots") + 64 * F.size("stash")).alias("n")).orderBy("shard").collect():  # one row for each filter
        if groups[-1] and size + x["n"] > FILTER_BYTES:
            groups.append([])
            size = 0
        groups[-1].append(x["shard"])
        size += x["n"]
    held = stored(_held(docs, index.min_chars), "line-holdings") if len(groups) > 1 else None
    out = None
    for group in groups:
        rows = index.filters.where(F.col("shard").between(group[0], group[-1])).collect() if group else []  # at most FILTER_BYTES
        known = _Known(docs.sparkSession.sparkContext.broadcast({x["shard"]: (bytes(x["slots"]), [bytes(k) for k in x["stash"]]) for x in rows}), index.shards)
        part = held.mapInArrow(lambda batches, known=known: map(known, batches), held.schema) if held else _held(docs, index.min_chars, known)
        out = part if out is None else out.unionByName(part)
    return out


def _count(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last"))


def _shard(shards: int):
    return (F.conv(F.hex(F.substring("key", 13, 4)), 16, 10).cast("long") % shards).cast("int").alias("shard")


def _shards_for(repeated: int) -> int:
    return max(1, -(-repeated // SHARD_KEYS))


def _row(shard: int, filter_: CuckooFilter, full: bool) -> pa.Table:
    slots, stash = filter_.dump()
    return pa.table({"shard": pa.array([shard], pa.int32()), "slots": pa.array([slots], pa.binary()), "stash": pa.array([stash], pa.list_(pa.binary())), "full": [full]})


def _built(keys: DataFrame, shards: int) -> DataFrame:
    """New filters, one for each shard of the keys."""

    def build(keys: pa.Table) -> pa.Table:
        filter_ = CuckooFilter.for_keys(len(keys))
        filter_.add(keys.column("key").to_pylist())
        return _row(keys.column("shard")[0].as_py(), filter_, False)

    return keys.select("key", _shard(shards)).groupBy("shard").applyInArrow(build, FILTERS)


def _updated(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """Filters after ``changes``: (key, added), true for a line that reached the threshold and false for one that fell below.

    A filter without room for its changes is left as it is and marked as full.
    """

    def apply(old: pa.Table, new: pa.Table) -> pa.Table:
        shard = (old if len(old) else new).column("shard")[0].as_py()
        filter_ = CuckooFilter.load(old.column("slots")[0].as_py(), old.column("stash")[0].as_py()) if len(old) else CuckooFilter.for_keys(0)
        keys, added = new.column("key").to_pylist(), new.column("added").to_pylist()
        coming = [k for k, a in zip(keys, added, strict=True) if a]
        if not filter_.room_for(len(coming)):
            return _row(shard, filter_, True)
        filter_.remove([k for k, a in zip(keys, added, strict=True) if not a])
        filter_.add(coming)
        return _row(shard, filter_, False)

    return filters.groupBy("shard").cogroup(changes.select("key", "added", _shard(shards)).groupBy("shard")).applyInArrow(apply, FILTERS)


def build_index(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
    """Index every line of at least ``min_chars`` characters; lines held by ``min_docs`` documents count as repeated."""
    holdings = stored(_held(docs, min_chars), "line-holdings")
    counts = stored(_count(holdings), "line-counts")
    reached = counts.where(F.col("n_docs") >= min_docs).select("key")
    shards = _shards_for(reached.count())
    return LineIndex(holdings, counts, stored(_built(reached, shards), "line-filters"), shards, min_docs, min_chars)


def _changed(index: LineIndex, holdings: DataFrame, touched: DataFrame) -> LineIndex:
    """The index after ``holdings`` replaced the old ones; only lines in ``touched`` (distinct keys) are counted again.

    Filters take in the changes. One that is full is built anew from the exact counts, and so are
    all when there are twice as many repeated lines as the shards are made for.
    """
    holdings = stored(holdings, "line-holdings")
    fresh = _count(holdings.join(touched, "key", "left_semi"))
    counts = stored(index.counts.join(touched, "key", "left_anti").unionByName(fresh), "line-counts")
    repeated = lambda t, name: t.where(F.col("n_docs") >= index.min_docs).select("key", F.lit(True).alias(name))
    reached, shards = repeated(counts, "added"), index.shards
    if (wanted := _shards_for(reached.count())) > 2 * shards:
        shards, filters = wanted, stored(_built(reached, wanted), "line-filters")
    else:
        moved = repeated(index.counts, "was").join(reached, "key", "full").where("was is null or added is null")
        filters = stored(_updated(index.filters, moved.select("key", F.coalesce("added", F.lit(False)).alias("added")), shards), "line-filters")
        full = filters.where("full").select("shard")
        anew = _built(reached.withColumn("shard", _shard(shards)).join(full, "shard", "left_semi"), shards)
        filters = stored(filters.where("not full").unionByName(anew), "line-filters")
    return LineIndex(holdings, counts, filters, shards, index.min_docs, index.min_chars)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with the lines of further documents."""
    new = stored(_held(docs, index.min_chars), "line-holdings")
    return _changed(index, index.holdings.unionByName(new), new.select("key").distinct())


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents in ``ids`` (a doc_id column), as if they had never been added."""
    ids = ids.select("doc_id").distinct()
    gone = index.holdings.join(ids, "doc_id", "left_semi").select("key").distinct()
    return _changed(index, index.holdings.join(ids, "doc_id", "left_anti").select("key", "doc_id"), gone)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that the index calls repeated, except in the last document holding each.

    All columns stay, ``text`` has its remaining lines joined by line feeds, and
    n_lines (before) and n_dropped are added, replacing columns of that name.
    Null text counts as one empty line and comes back empty; documents stay even
    if no line does. Rows that repeat a doc_id count each and lose the same lines.
    """
    maybe = stored(_maybe_repeated(docs, index), "line-candidates")
    sizes = maybe.groupBy("key").agg(F.count("*").alias("n_held"))
    repeated = stored(sizes.join(index.counts.where(F.col("n_docs") >= index.min_docs), "key"), "repeated-lines")
    doomed = attach(maybe, repeated, "key", "n_held").where("doc_id <> last").groupBy("doc_id").agg(F.collect_set("key").alias("_doomed"))
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.select(*rest, "text").join(doomed.hint("shuffle_hash"), "doc_id", "left")

    min_chars = index.min_chars

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, lines, dropped = [], [], []
        for text, doomed in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("_doomed").to_pylist(), strict=True):
            text = text or b""
            n = text.count(b"\n") + 1
            if doomed:
                doomed = set(doomed)
                kept = [x for x, key in zip(text.split(b"\n"), line_keys(text, min_chars), strict=True) if key not in doomed]
                dropped.append(n - len(kept))
                text = b"\n".join(kept)
            else:
                dropped.append(0)
            texts.append(text)
            lines.append(n)
        return record(**{c: batch.column(c) for c in rest}, text=pa.array(texts, pa.binary()).cast(pa.string()), n_lines=np.array(lines, np.int64), n_dropped=np.array(dropped, np.int64))

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return map_slices(joined, clean, f"{schema}, text string, n_lines long, n_dropped long").select(*(c for c in docs.columns if c in rest or c == "text"), "n_lines", "n_dropped")
