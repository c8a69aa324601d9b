"""Exact duplicates by chunk recipes.

A text is cut where its content says so, and every chunk gets a 128-bit
identifier. Each distinct chunk is moved once, to verify that its identifier
stands for one content only; after that, texts are compared by their short lists
of identifiers, so a long document never travels whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import attach, stored
from shelfwise.llm.textbytes import flat, map_slices, record

SHORTEST, LONGEST = 1 << 10, 1 << 16
CUT_BITS = 12  # a cut every 4 KB on average
SEEDS = range(4)


def normalized(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of the texts with each run of ASCII white space made one space."""
    data, rows = flat(texts)
    white = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    keep = ~white
    keep[1:] |= ~white[:-1]
    starts = rows[rows < len(data)]
    keep[starts] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(white, np.uint8(0x20), data)[keep], kept[rows]


def chunk_ends(data: np.ndarray, rows: np.ndarray) -> list[list[int]]:
    """For each text, where its chunks end: after eight bytes whose hash ends in zeros, within the length limits."""
    candidates = np.zeros(0, np.int64)
    if len(data) > 8:
        four = data[3:].astype(np.uint32)
        for k in (1, 2, 3):
            four |= data[3 - k : len(data) - k].astype(np.uint32) << np.uint32(8 * k)
        mixed = (four[4:] * np.uint32(0x9E3779B1)) ^ (four[:-4] * np.uint32(0x85EBCA77))
        candidates = np.flatnonzero((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - CUT_BITS) == 0) + 8
    out = []
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        ends = []
        while end - start > SHORTEST:
            i = np.searchsorted(candidates, start + SHORTEST)
            cut = min(int(candidates[i]) if i < len(candidates) else end, start + LONGEST, end)
            ends.append(cut)
            start = cut
        out.append(ends if start == end and ends else [*ends, end])
    return out


def recipes(docs: DataFrame, seed: int = 0, bits: int = 128) -> DataFrame:
    """doc_id, the recipe (chunk identifiers end to end) and the SHA-256 of each normalised text."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, rows = normalized(batch.column("text"))
        text = data.tobytes()
        lists, digests = [], []
        for start, ends in zip(rows.tolist(), chunk_ends(data, rows), strict=False):
            digests.append(hashlib.sha256(text[start : ends[-1]]).hexdigest())
            lists.append(b"".join(_identifier(text[a:b], seed, bits) for a, b in zip([start, *ends], ends, strict=False)))
        return record(doc_id=batch.column("doc_id"), recipe=pa.array(lists, pa.binary()), text_sha256=pa.array(digests, pa.string()))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), make, f"doc_id {id_type}, recipe binary, text_sha256 string")


def _identifier(chunk: bytes, seed: int, bits: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)[: bits // 8]


def verified(docs: DataFrame, seed: int = 0, bits: int = 128) -> bool:
    """Whether no two different chunks of the corpus share an identifier. Each task sends a chunk once per slice."""

    def chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, rows = normalized(batch.column("text"))
        text = data.tobytes()
        distinct = {text[a:b] for start, ends in zip(rows.tolist(), chunk_ends(data, rows), strict=False) for a, b in zip([start, *ends], ends, strict=False)}
        return record(id=pa.array([_identifier(c, seed, bits) for c in distinct], pa.binary()), chunk=pa.array(list(distinct), pa.binary()))

    distinct = map_slices(docs.select("text"), chunks, "id binary, chunk binary").groupBy("id", "chunk").count()
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, bits: int = 128) -> DataFrame:
    """For every document, the one that stands for its text.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; null counts as empty. Returns doc_id, keep_id (the smallest
    doc_id with that text), group_size, kept and text_sha256 (of the normalised
    text). Rows that repeat a doc_id count each and share its fate; an empty table
    gives no rows. Should an identifier ever stand for two chunks, all are
    computed again with another seed.
    """
    for seed in SEEDS:
        if verified(docs, seed, bits):
            break
    else:
        raise RuntimeError(f"chunk identifiers of {bits} bits collide with every seed")
    made = stored(recipes(docs, seed, bits), "recipes")
    groups = stored(made.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "recipe-groups")
    out = attach(made, groups, "recipe", "group_size")
    return out.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
