"""Compact token-id files.

A file holds blocks of a few MB of text. In a block, ids are numbered by
frequency, the commonest being 0, so that most take one byte. Numbers are coded
in one to four bytes; their byte counts stand apart, as two bits each, in control
bytes, which lets numpy decode a whole block with table lookups.

    payload  = 4 x uint64: documents, ids, bytes of the lengths, bytes of the ranking
               lengths, ranking (ids by falling frequency), ranked ids; each coded as
    coded    = control bytes (four numbers each, first number lowest), data bytes

Blocks are rows of an uncompressed Parquet table beside their document ids, so
they are written and committed like any Spark output, on any shared storage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import binary_column, record, slices
from shelfwise.llm.tokens import encoder

LENGTHS = np.stack([(np.arange(256) >> (2 * k) & 3) + 1 for k in range(4)], axis=1).astype(np.uint8)


def code(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers as control bytes followed by data bytes."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    control[: len(numbers)] = extra
    control = (control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes() + numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode(coded: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of :func:`code`."""
    raw = np.frombuffer(coded, np.uint8)
    controls = -(-n // 4)
    lengths = LENGTHS[raw[:controls]].reshape(-1)[:n]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    data = np.concatenate([raw[controls:], np.zeros(3, np.uint8)])
    out = data[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        out[longer] |= data[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def write_block(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """One payload from the ids of all documents end to end and the documents' lengths."""
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranking] = np.arange(len(ranking), dtype=np.uint32)
    head, names, body = code(lengths), code(ranking), code(rank[ids])
    return np.array([len(lengths), len(ids), len(head), len(names)], "<u8").tobytes() + head + names + body


def read_block(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and document lengths of a payload."""
    docs, n, head, names = (int(x) for x in np.frombuffer(payload[:32], "<u8"))
    lengths = decode(payload[32 : 32 + head], docs)
    ranks = decode(payload[32 + head + names :], n)
    ranking = decode(payload[32 + head : 32 + head + names], int(ranks.max()) + 1 if n else 0)
    return ranking[ranks], lengths


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts, close each with ``end_id`` and write them to ``path`` in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizer file. Null texts count as empty;
    rows with a null doc_id come first, repeated ids stand side by side.
    """

    def run(batches):
        part, before = TaskContext.get().partitionId(), 0
        for block, s in enumerate(s for b in batches for s in slices(b)):
            ids, rows = encoder(tokenizer).encode(s.column("text"))
            ids = np.insert(ids, rows[1:], end_id)
            payload = write_block(ids, np.diff(rows) + 1)
            column = s.column("doc_id")
            yield record(part=np.array([part], np.int32), block=np.array([block], np.int32), before=np.array([before]), n_ids=np.array([len(ids)]), doc_ids=pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column), payload=pa.array([payload], pa.binary()))
            before += len(ids)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part int, block int, before long, n_ids long, doc_ids array<{id_type}>, payload binary"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens and ids (uint32, little-endian)."""
    files = spark.read.parquet(path)
    places, total = {}, 0
    for part, n in files.groupBy("part").agg(F.sum("n_ids")).orderBy("part").collect():  # one row per written partition
        places[part], total = total, total + n

    def run(batches):
        for b in batches:
            for i in range(b.num_rows):
                ids, lengths = read_block(b.column("payload")[i].as_py())
                ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                start = places[b.column("part")[i].as_py()] + b.column("before")[i].as_py() + ends[:-1]
                yield record(doc_id=b.column("doc_ids")[i].values, start=start, n_tokens=lengths.astype(np.int64), ids=binary_column(ids, ends))

    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids binary")
