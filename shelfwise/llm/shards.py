"""Balanced contiguous shards by prefix sums over document sizes."""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import stored
from shelfwise.llm.textbytes import record

ROW_BYTES = 16
LONG = "part int, before long, row long"


def _running(batches):
    """Bytes and rows before each row of this partition."""
    part, total, rows = TaskContext.get().partitionId(), 0, 0
    for b in batches:
        sizes = b.column("size").to_numpy()
        ends = np.cumsum(sizes) + total
        yield record(**dict(zip(b.schema.names, b.columns, strict=True)), part=np.full(len(sizes), part, np.int32), before=ends - sizes, row=np.arange(rows, rows + len(sizes)))
        total, rows = int(ends[-1]) if len(sizes) else total, rows + len(sizes)


def assign_shards(docs: DataFrame, n_shards: int, tolerance: float = 0.01) -> DataFrame:
    """Deal documents into ``n_shards`` runs of nearly equal bytes.

    A document weighs its text's UTF-8 bytes (null: none) plus 16. Documents are
    lined up by text hash, so equal texts stand side by side and every shard is a
    mix of the corpus; only ids, sizes and hashes are shuffled. Each partition
    adds up its sizes, the totals give every partition its place in the line, and
    the line is cut at equal targets. A cut that would part equal texts moves to
    the nearer end of their run if that is within ``tolerance`` of a shard, so
    shards stay balanced even when one text makes up much of the corpus.

    Returns doc_id, size, text_crc32, shard and slot (the place in the shard,
    from 0). An empty table gives no rows; with fewer documents than shards, some
    shards stay empty. Rows with a null or repeated doc_id are placed like others.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, size long, text_crc32 long, text_hash long, {LONG}"
    line = stored(sized.repartitionByRange("text_hash", "doc_id").sortWithinPartitions("text_hash", "doc_id").mapInArrow(_running, schema), "shard-line")
    totals = line.groupBy("part").agg(F.max(F.col("before") + F.col("size")), F.max("row") + 1).orderBy("part").collect()  # one row per partition
    parts, sizes, rows = (np.array(x, np.int64) for x in zip(*totals, strict=True)) if totals else (np.zeros(0, np.int64),) * 3
    places = {int(p): (int(a), int(b)) for p, a, b in zip(parts, np.cumsum(sizes) - sizes, np.cumsum(rows) - rows, strict=True)}
    cuts = _cut_rows(line, places, int(sizes.sum()), n_shards, tolerance) if totals else np.zeros(1, np.int64)

    def deal(batches):
        for b in batches:
            row = b.column("row").to_numpy() + np.array([places[p][1] for p in b.column("part").to_pylist()], np.int64)
            shard = np.searchsorted(cuts, row, side="right") - 1
            yield record(doc_id=b.column("doc_id"), size=b.column("size"), text_crc32=b.column("text_crc32"), shard=shard.astype(np.int32), slot=row - cuts[shard])

    return line.mapInArrow(deal, f"doc_id {id_type}, size long, text_crc32 long, shard int, slot long")


def _cut_rows(line: DataFrame, places: dict, total: int, n: int, tolerance: float) -> np.ndarray:
    """The row number in the whole line at which each shard begins."""
    spark = line.sparkSession
    at = spark.createDataFrame([(p, *x) for p, x in places.items()], "part int, bytes_before long, rows_before long")
    placed = line.join(F.broadcast(at), "part").select("text_hash", "size", (F.col("before") + F.col("bytes_before")).alias("start"), (F.col("row") + F.col("rows_before")).alias("row"))
    # targets passed by the end of a document; the one that passes target k lies over it
    passed = F.floor((F.col("start") + F.col("size")) * n / total)
    edges = placed.withColumn("passed", passed).where(passed > F.floor(F.col("start") * n / total))
    runs = placed.join(F.broadcast(edges.select("text_hash").distinct()), "text_hash").groupBy("text_hash").agg(
        F.min("start").alias("a"), F.max(F.col("start") + F.col("size")).alias("b"), F.min("row").alias("a_row"), (F.max("row") + 1).alias("b_row")
    )
    found = sorted(edges.join(F.broadcast(runs), "text_hash").select("start", "size", "row", "a", "b", "a_row", "b_row", "passed").collect())  # at most one row per cut
    cuts, passes = [0], [x["passed"] for x in found]
    for k in range(1, n):
        target = k * total / n
        x = found[int(np.searchsorted(passes, k))]
        near = lambda options: min(options, key=lambda o: abs(o[0] - target))
        edge = near([(x["a"], x["a_row"]), (x["b"], x["b_row"])])
        if abs(edge[0] - target) > tolerance * total / n:
            edge = near([(x["start"], x["row"]), (x["start"] + x["size"], x["row"] + 1)])
        cuts.append(max(cuts[-1], edge[1]))
    return np.array(cuts, np.int64)
