"""Pack tokenised documents into training sequences with a grouping genetic algorithm.

Documents are dealt at random into blocks. Where a document goes depends on its
length only, so a block is evolved as a table of lengths: a packing is a list of
sequences, each a tuple of lengths. Several islands evolve each block from
different starts, by best fit and by filling one sequence at a time; between epochs every island receives the best packing of each
other one. Packings and length tables are bounded by the block, not the corpus.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import stored
from shelfwise.llm.textbytes import binary_column, map_slices, record
from shelfwise.llm.tokens import encoder

BLOCK_PIECES = 20_000
ISLANDS, EPOCHS, GENERATIONS = 3, 2, 12
MOST_TASKS = 20_000
END = 0

Packing = list[tuple[int, ...]]


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Encode whole texts, end each with id 0, and cut those over ``capacity`` into full pieces behind a shorter first one.

    ``tokenizer`` is the content of a tokenizer file. Returns doc_id, piece
    (from 0), start (ids of the document before it), length and ids (unsigned
    32-bit, little-endian). A null or empty text is one piece holding the end id.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, rows = encoder(tokenizer).encode(batch.column("text"))
        ids = np.insert(ids, rows[1:], END).astype("<u4")
        rows = rows + np.arange(len(rows))
        lengths = np.diff(rows)
        pieces = -(-lengths // capacity)
        doc = np.repeat(np.arange(len(lengths)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = lengths - (pieces - 1) * capacity
        start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
        length = np.where(piece == 0, first[doc], capacity)
        return record(doc_id=batch.column("doc_id").take(pa.array(doc)), piece=piece.astype(np.int32), start=start, length=length, ids=binary_column(ids, np.append(rows[doc] + start, rows[-1])))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int, into: Packing = ()) -> Packing:
    """Put each length, in the given order, where it leaves the least room; open a sequence when none has room."""
    bins = [list(b) for b in into]
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set when some sequence has room r
    for i, b in enumerate(bins):
        if room := capacity - sum(b):
            by_room[room].append(i)
            rooms |= 1 << room
    for x in lengths:
        if fits := rooms >> x:
            room = x + (fits & -fits).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[i].append(x)
        else:
            room, i = capacity, len(bins)
            bins.append([x])
        if room > x:
            by_room[room - x].append(i)
            rooms |= 1 << (room - x)
    return [tuple(b) for b in bins]


def fullest_fit(lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """Fill one sequence after another: the longest length left, then the one or two others that leave the least room, and so on.

    Best fit looks at one length at a time and misses lengths that fill a sequence
    only together. Which of several equally good fillings is taken is left to chance.
    """
    left = Counter(lengths)
    have = sum(1 << x for x in left)  # bit x is set while length x is left
    out = []

    def take(x: int) -> int:
        nonlocal have
        left[x] -= 1
        if not left[x]:
            have ^= 1 << x
        return x

    while have:
        b = [take(have.bit_length() - 1)]
        room = capacity - b[0]
        while fits := have & ((1 << (room + 1)) - 1):
            longest = fits.bit_length() - 1
            best, pair = longest, (longest,)
            kinds = [x for x in range(longest, 0, -1) if fits >> x & 1] if best < room else []
            from_ = rng.randrange(len(kinds)) if kinds else 0
            for x in kinds[from_:] + kinds[:from_]:
                rest = fits & ((1 << (room - x + 1)) - 1)
                if left[x] == 1:
                    rest &= ~(1 << x)
                if rest and x + rest.bit_length() - 1 > best:
                    best, pair = x + rest.bit_length() - 1, (x, rest.bit_length() - 1)
                    if best == room:
                        break
            b += [take(x) for x in pair]
            room -= best
        out.append(tuple(b))
    return out


def crossover(ours: Packing, theirs: Packing, capacity: int, rng: random.Random) -> Packing:
    """Take over whole full sequences of the other parent and repair what they double.

    Sequences of ours that hold a length now present twice are opened; what is
    left of them is placed again by best fit, longest first.
    """
    full = [b for b in theirs if sum(b) == capacity]
    taken = rng.sample(full, len(full) // 3)
    double = Counter(x for b in taken for x in b)
    kept, loose = [], []
    for b in sorted(ours, key=sum):  # ill-filled sequences are opened first
        if any(double[x] for x in b):
            for x in b:
                if double[x]:
                    double[x] -= 1
                else:
                    loose.append(x)
        else:
            kept.append(b)
    return taken + best_fit(sorted(loose, reverse=True), capacity, kept)


def _cost(packing: Packing) -> tuple[int, int]:
    """Fewer sequences first; among equals, full ones beside nearly empty ones."""
    return len(packing), -sum(sum(b) ** 2 for b in packing)


def evolve(sizes: list[tuple[int, int]], capacity: int, arrivals: list[Packing], seed: int) -> Packing:
    """One epoch of one island over ``sizes``, (length, count) pairs; ends early at the smallest possible number of sequences."""
    rng = random.Random(seed)
    lengths = [x for x, n in sorted(sizes, reverse=True) for _ in range(n)]
    least = -(-sum(lengths) // capacity)
    population = list(arrivals) or [best_fit(lengths, capacity)]
    if len(min(population, key=_cost)) > least:
        population.append(fullest_fit(lengths, capacity, rng))
    while len(population) < 4 and len(min(population, key=_cost)) > least:
        # a nearly sorted start: the same rule meets the lengths in another order
        population.append(best_fit(sorted(lengths, key=lambda x: -x * rng.uniform(0.8, 1)), capacity))
    for _ in range(GENERATIONS):
        population.sort(key=_cost)
        if len(population[0]) <= least:
            break
        ours, theirs = rng.sample(population, 2)
        child = crossover(ours, theirs, capacity, rng)
        if _cost(child) < _cost(population[-1]):
            population[-1] = child
    return min(population, key=_cost)


def _flat(packing: Packing) -> list[int]:
    """Lengths with a 0 behind each sequence."""
    return [x for b in packing for x in (*b, 0)]


def _packing(flat: list[int]) -> Packing:
    out, b = [], []
    for x in flat:
        if x:
            b.append(x)
        else:
            out.append(tuple(b))
            b = []
    return out


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces in as few sequences of ``capacity`` tokens as the search finds.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; all its columns are kept
    and sequence_id and offset (tokens before the piece in its sequence) are
    added. Every row gets a place, repeated rows too. An empty table gives no rows.
    """
    pieces = stored(pieces, "pieces")
    blocks = -(-pieces.count() // BLOCK_PIECES) or 1
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(*(c for c in pieces.columns if c != "ids")), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy("block", "length").count().groupBy("block").agg(F.collect_list(F.struct("length", "count")).alias("sizes"))  # at most ``capacity`` entries
    state = sizes.withColumn("arrivals", F.lit(None).cast("array<array<int>>"))
    for epoch in range(EPOCHS):

        def live(batches, epoch=epoch):
            for batch in batches:
                for x in batch.to_pylist():
                    best = evolve([(s["length"], s["count"]) for s in x["sizes"]], capacity, [_packing(a) for a in x["arrivals"] or []], zlib.crc32(repr((x["block"], x["island"], epoch)).encode()))
                    yield pa.RecordBatch.from_pylist([{"block": x["block"], "elite": _flat(best)}], pa.schema([("block", pa.int32()), ("elite", pa.list_(pa.int32()))]))

        islands = state.withColumn("island", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS)))).repartition(min(blocks, MOST_TASKS), "block", "island")  # few bytes but much work: sized by blocks
        elites = stored(islands.mapInArrow(live, "block int, elite array<int>"), "elites")
        state = sizes.join(elites.groupBy("block").agg(F.collect_list("elite").alias("arrivals")), "block")

    kept = [f for f in pieces.schema.fields]

    def place(of: pa.Table, plans: pa.Table) -> pa.Table:
        packing = min((_packing(p) for p in plans.column("elite").to_pylist()), key=_cost)
        lengths = of.column("length").to_numpy()
        waiting = np.argsort(-lengths, kind="stable")
        spots = sorted(((x, i, sum(b[:k])) for i, b in enumerate(packing) for k, x in enumerate(b)), key=lambda s: -s[0])
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        sequence[waiting] = [s[1] for s in spots]
        offset[waiting] = [s[2] for s in spots]
        block = of.column("block")[0].as_py()
        out = of.select([f.name for f in kept])
        return out.append_column("sequence_id", pa.array(sequence + (block << 32))).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", sequence_id long, offset long"
    return dealt.groupBy("block").cogroup(elites.groupBy("block")).applyInArrow(place, schema)
