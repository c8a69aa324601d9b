"""Exact highest inner products by aggregating sorted lists without random access.

Each dimension of a segment of vectors is a list sorted by value. The lists are
read in step, from the top for queries with a positive weight there and from the
bottom for the others. An entry not read yet is at most (at least) as good as
the last one read, and at least (at most) as good as the end of its list, which
bounds every vector's score from above and below. Reading ends for a query when few vectors outside the
best can still qualify; only their scores are then worked out in full.

Queries are sent to the tasks in blocks of bounded size, one pass over the
vectors for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.groups import stored
from shelfwise.llm.textbytes import binary_column, record

SEGMENT, BATCH = 4096, 256  # vectors read together, and queries scored together: 8 MB for each table of bounds
CHUNK_QUERIES, BLOCK_BYTES = 1024, 64 << 20
DEPTHS = (0.3, 0.5, 0.75, 1.0)  # parts of the lists after which bounds are compared
FEW = 1 / 16  # of a segment: so many vectors are scored in full instead of reading on
PAIRS = 1 << 17
NEVER = -np.inf


def whole_vectors(batch: pa.RecordBatch, scale: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, components as ``floor(scale * x)`` end to end, and offsets, of the vectors without null or non-finite components."""
    lists = batch.column(1)
    values, offsets = lists.values, lists.offsets.to_numpy()
    flawed = np.zeros(len(values) + 1, np.int64)
    x = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False).astype(np.float64) if len(values) else np.zeros(0)
    np.cumsum(~np.isfinite(x), out=flawed[1:])
    good = lists.is_valid().to_numpy(zero_copy_only=False) & (flawed[offsets[1:]] == flawed[offsets[:-1]])
    lengths = np.diff(offsets)
    inside = np.repeat(good, lengths)
    at = np.concatenate([[0], np.cumsum(lengths[good])])
    return batch.column(0).filter(pa.array(good)), np.floor(x[offsets[0] : offsets[-1]][inside] * scale).astype(np.int64), at


def _matrix(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; missing components are 0."""
    lengths = np.diff(offsets)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


class Segment:
    """Vectors with one sorted list for each dimension, read from both ends."""

    def __init__(self, x: np.ndarray):
        self.x = x.astype(np.float64)
        self.order = np.argsort(x, axis=0, kind="stable")
        self.lists = np.take_along_axis(self.x, self.order, axis=0)
        self.done = 0
        #: what is known of each entry: its value once read, before that the end of its list
        self.high_least = np.repeat(self.lists[:1], len(x), axis=0)
        self.low_most = np.repeat(self.lists[-1:], len(x), axis=0)

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Read on to ``depth`` entries from either end. The most and least that entries can add to a positive weight, then to a negative one."""
        n, columns = len(self.x), np.arange(self.x.shape[1])
        top, bottom = slice(n - depth, n - self.done), slice(self.done, depth)
        self.high_least[self.order[top], columns] = self.lists[top]
        self.low_most[self.order[bottom], columns] = self.lists[bottom]
        self.done = depth
        return np.maximum(self.high_least, self.lists[n - depth]), self.high_least, np.minimum(self.low_most, self.lists[depth - 1]), self.low_most


def _exact(x: np.ndarray, queries: np.ndarray, row: np.ndarray, query: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", x[row[a : a + PAIRS]], queries[query[a : a + PAIRS]]) for a in range(0, len(row), PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _distinct(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` ids of each distinct vector: no query has more of them among its best."""
    order = np.lexsort((ids, *x.T)) if x.shape[1] else np.argsort(ids, kind="stable")
    new = np.append(True, (x[order][1:] != x[order][:-1]).any(axis=1))
    start = np.flatnonzero(new)
    return np.sort(order[np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order)))) < k])


class Best:
    """The ``k`` best vectors of every query so far, by falling score, then by id."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.queries, self.x, self.k = ids, x, k
        self.query, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = np.full(len(ids), NEVER)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = np.append(self.query, query), np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.query, self.ids, self.scores = query[keep], ids[order][keep], scores[order][keep]
        last = place[keep] == self.k - 1
        self.least[self.query[last]] = self.scores[last]

    def look_through(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Read a segment's lists for all queries."""
        if not len(ids):
            return
        some = _distinct(ids, x, self.k + 1)  # one more, for a query that is itself among them
        ids, x = ids[some], x[some]
        segment = Segment(x)
        open_ = np.arange(len(self.queries))
        for depth in dict.fromkeys(max(1, int(np.ceil(len(ids) * d))) for d in DEPTHS):
            high_most, high_least, low_least, low_most = segment.read(depth)
            still = []
            for part in np.split(open_, np.arange(BATCH, len(open_), BATCH)):
                up, down = np.maximum(self.x[part], 0).astype(np.float64), np.minimum(self.x[part], 0).astype(np.float64)
                upper = up @ high_most.T + down @ low_least.T
                own = self.queries[part][:, None] == ids[None, :]
                upper[own] = NEVER
                least = self.least[part]
                if len(ids) > self.k and (depth == len(ids) or np.isneginf(least).any()):
                    lower = upper if depth == len(ids) else np.where(own, NEVER, up @ high_least.T + down @ low_most.T)
                    least = np.maximum(least, np.partition(lower, -self.k, axis=1)[:, -self.k])
                # sums above 2**53 are rounded; the margin keeps every vector that might qualify
                margin = 1e-12 * (np.abs(self.x[part]).astype(np.float64) @ np.abs(segment.lists[[0, -1]]).max(axis=0))
                can = (upper >= (least - margin * (margin > 1))[:, None]) & ~own
                ended = (can.sum(axis=1) <= FEW * len(ids)) | (depth == len(ids))
                query, row = np.nonzero(can & ended[:, None])
                if len(query):
                    self.add(part[query], ids[row], _exact(x, self.x, row, part[query]))
                still.append(part[~ended])
            open_ = np.concatenate(still)
            if not len(open_):
                return


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query: query_id, rank (from 1), vec_id and score.

    Both inputs have an integer id as first and an array of numbers as second
    column; components count as ``floor(scale * x)``, so scores are whole numbers
    (they must fit 64 bits). Ties go to the smaller id. A row is no candidate for
    the query of its own id. Vectors that are null or hold null or non-finite
    components take no part, nor do null ids; a shorter vector counts as filled up with
    zeros. Rows that repeat an id are candidates, and queries, each of its own. A
    query with fewer than ``k`` candidates gets them all, one without any no row.
    """

    def chunks(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, CHUNK_QUERIES):
                ids, x, at = whole_vectors(batch.slice(a, CHUNK_QUERIES), scale)
                if len(ids):
                    yield record(ids=binary_column(ids.to_numpy().astype(np.int64), np.array([0, len(ids)])), x=binary_column(x, np.array([0, len(x)])), at=binary_column(at, np.array([0, len(at)])))

    def plain(df: DataFrame) -> DataFrame:
        return df.select(F.col(df.columns[0]).cast("long").alias("id"), F.col(df.columns[1]).cast("array<double>").alias("x")).where("id is not null")

    asked = stored(plain(queries).mapInArrow(chunks, "ids binary, x binary, at binary").withColumn("chunk", F.monotonically_increasing_id()), "query-vectors")
    sizes = asked.select("chunk", F.length("x").alias("n")).orderBy("chunk").collect()  # one row for each thousand queries
    blocks, total = [[]], 0
    for x in sizes:
        if blocks[-1] and total + x["n"] > BLOCK_BYTES:
            blocks.append([])
            total = 0
        blocks[-1].append(x["chunk"])
        total += x["n"]
    spark, found = vectors.sparkSession, None
    rows = plain(vectors)
    for block in blocks:
        held = asked.where(F.col("chunk").between(block[0], block[-1])).collect() if block else []  # at most BLOCK_BYTES
        sent = spark.sparkContext.broadcast([(x["chunk"], bytes(x["ids"]), bytes(x["x"]), bytes(x["at"])) for x in held])
        part = stored(rows.mapInArrow(lambda b, sent=sent: _search(b, sent.value, k, scale), "chunk long, place int, query_id long, vec_id long, score long"), "best-vectors")
        found = part if found is None else found.unionByName(part)
        sent.destroy()
    order = Window.partitionBy("chunk", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(batches, queries: list[tuple], k: int, scale: int):
    """The best vectors of one task for every query."""
    parts = [(np.frombuffer(ids, np.int64), np.frombuffer(x, np.int64), np.frombuffer(at, np.int64)) for _, ids, x, at in queries]
    if not parts:
        return
    width = max(int(np.diff(at).max(initial=0)) for _, _, at in parts)
    best = Best(np.concatenate([p[0] for p in parts]), np.concatenate([_matrix(x, at, width) for _, x, at in parts]), k)
    chunk = np.repeat([q[0] for q in queries], [len(p[0]) for p in parts])
    place = np.concatenate([np.arange(len(p[0])) for p in parts])
    waiting, n = [], 0

    def look() -> None:
        ids, x = np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting])
        best.look_through(ids, x)

    for batch in batches:
        for a in range(0, batch.num_rows, SEGMENT):
            ids, x, at = whole_vectors(batch.slice(a, SEGMENT), scale)
            # components beyond the longest query meet only zeros
            short = np.minimum(np.diff(at), width)
            x = x[(np.arange(len(x)) - np.repeat(at[:-1], np.diff(at))) < width]
            waiting.append((ids.to_numpy().astype(np.int64), _matrix(x, np.concatenate([[0], np.cumsum(short)]), width)))
            n += len(ids)
            if n >= SEGMENT:
                look()
                waiting, n = [], 0
    if waiting:
        look()
    yield record(chunk=chunk[best.query], place=place[best.query].astype(np.int32), query_id=best.queries[best.query], vec_id=best.ids, score=best.scores)
