"""Toxicity scores from the nearest labelled examples.

Texts are vectors of eight-byte grams weighted by TF-IDF: parts of long words, and
the beginnings of words with the space in front, short words being whole. Labels choose the grams; the whole corpus
gives their document frequencies. The examples' index keeps the postings of each
gram in blocks with their largest weight, so that a search opens only the blocks
that can still hold one of the nearest examples, and finds exactly those.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import stored
from shelfwise.llm.textbytes import binary_column, flat, map_slices, record, slices

EXAMPLES_PER_LABEL = 4000
LEAST_EVIDENCE = 15.0  # chance alone gives it to one gram in 9,000; chosen by cross-validation
NEIGHBOURS, BLOCK = 15, 64
GRAM_BYTES = 8

#: ASCII letters and digits stay, everything else in ASCII separates words.
PLAIN = np.array([b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The gram that starts at each byte of the lower-cased texts, as a number, and the row offsets.

    A space is put before every text. A gram that starts with the space in front
    of a word stops at the word's end; any other that would run past its word, and
    a space without a word behind it, is 0.
    """
    data, rows = flat(pc.utf8_lower(pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ")))
    plain = np.append(PLAIN[data], np.full(GRAM_BYTES, 32, np.uint8))
    n = len(data)
    blank = plain[:n] == 32
    out, inside = plain[:n].astype(np.uint64), np.ones(n, bool)
    for k in range(1, GRAM_BYTES):
        inside &= plain[k : n + k] != 32
        out <<= np.uint64(8)
        out |= plain[k : n + k] * inside
    out[~inside & (~blank | (plain[1 : n + 1] == 32))] = 0
    return out, rows


class Lookup:
    """Finds a few known grams among very many: a table of 2**20 slots first, the exact number after."""

    def __init__(self, grams: np.ndarray):
        self.grams = np.sort(grams)
        self.slots = np.zeros(1 << 20, bool)
        self.slots[self._slot(self.grams)] = True

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, gram's place, times) of every known gram in every text, sorted by row."""
        grams, rows = _grams(texts)
        at = np.flatnonzero(self.slots[self._slot(grams)])
        place = np.minimum(np.searchsorted(self.grams, grams[at]), max(0, len(self.grams) - 1))
        sure = self.grams[place] == grams[at] if len(self.grams) else np.zeros(len(at), bool)
        row = np.searchsorted(rows, at[sure], side="right") - 1
        found, times = np.unique(row * len(self.grams) + place[sure], return_counts=True)
        return found // max(1, len(self.grams)), found % max(1, len(self.grams)), times


@dataclass
class Examples:
    """The inverted index: each gram's postings in blocks of examples, and its largest weight in every block.

    ``place[gram, block]`` is the row of ``postings`` with the gram's weights in the
    block's examples; row 0 is empty and stands for all blocks without the gram.
    """

    lookup: Lookup
    idf: np.ndarray
    postings: np.ndarray
    place: np.ndarray
    most: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    base: float
    base_votes: float

    def nearest(self, grams: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine, ties by place, opening blocks in the order of what they can hold."""
        bounds = (weights @ self.most[grams]) * (1 + 1e-5)  # never below a cosine for rounding
        order = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        found, cosines, opened, several = np.zeros(0, np.int64), np.zeros(0, np.float32), 0, 2
        while opened < len(order) and (len(found) < k or bounds[order[opened]] >= cosines[-1]):
            blocks = order[opened : opened + several]
            sums = weights @ self.postings[self.place[grams[:, None], blocks]].reshape(len(grams), -1)
            some = np.flatnonzero(sums)
            found, cosines = np.append(found, blocks[some // BLOCK] * BLOCK + some % BLOCK), np.append(cosines, sums[some])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
            opened, several = opened + several, several * 2
        return found, cosines

    def score(self, grams: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Toxic share of the votes, each example voting by its cosine and by how many labelled rows it stands for."""
        found, cosines = self.nearest(grams, weights) if len(grams) else (np.zeros(0, np.int64), np.zeros(0))
        votes = cosines.astype(np.float64) ** 2 * self.votes[found]
        # what the neighbours leave open goes to the share among texts without any known gram
        rest = max(0.0, 1 - float(cosines.max(initial=0))) * self.base_votes
        return float((votes @ self.toxic[found] + rest * self.base) / (votes.sum() + rest)) if len(found) else self.base, found, cosines


def index(vectors: list[tuple[np.ndarray, np.ndarray]], n_grams: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``postings``, ``place`` and ``most`` of the index over the examples' (grams, weights)."""
    blocks = -(-len(vectors) // BLOCK)
    example = np.repeat(np.arange(len(vectors)), [len(g) for g, _ in vectors])
    gram = np.concatenate([np.zeros(0, np.int64), *(g for g, _ in vectors)])
    held, row = np.unique(gram * blocks + example // BLOCK, return_inverse=True)
    postings = np.zeros((len(held) + 1, BLOCK), np.float32)
    postings[row + 1, example % BLOCK] = np.concatenate([np.zeros(0, np.float32), *(w for _, w in vectors)])
    place = np.zeros(n_grams * blocks, np.int32)
    place[held] = np.arange(1, len(held) + 1)
    place = place.reshape(n_grams, blocks)
    return postings, place, postings.max(axis=1)[place]


def _vectors(lookup: Lookup, idf: np.ndarray, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Grams and unit-length TF-IDF weights of each text."""
    row, gram, times = lookup.counts(texts)
    weight = ((1 + np.log(times)) * idf[gram]).astype(np.float32) if len(gram) else np.zeros(0, np.float32)
    at = np.searchsorted(row, np.arange(len(texts) + 1))
    parts = [(gram[a:b], weight[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return [(g, w / np.sqrt(w @ w)) if len(w) else (g, w) for g, w in parts]


def _telling_grams(sample: DataFrame, n: int, n_toxic: int) -> np.ndarray:
    """Grams whose presence goes with the label by a log-likelihood ratio of at least ``LEAST_EVIDENCE``."""

    def distinct(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, rows = _grams(batch.column("text"))
        toxic = batch.column("toxic").to_numpy()
        sets = [np.unique(grams[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
        every, owner = np.concatenate(sets), np.repeat(toxic, [len(x) for x in sets])
        found, place = np.unique(every, return_inverse=True)
        return record(gram=found.view(np.int64), held=np.bincount(place, minlength=len(found)), toxic=np.bincount(place, owner, len(found)).astype(np.int64))

    counts = map_slices(sample, distinct, "gram long, held long, toxic long").where("gram <> 0").groupBy("gram").agg(F.sum("held").alias("h"), F.sum("toxic").alias("t"))

    def part(seen, of: float, all_: float):
        """One cell's share of the ratio: observed times log(observed / expected)."""
        expected = of * all_ / n
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    h, t = F.col("h"), F.col("t")
    ratio = 2 * (part(t, h, n_toxic) + part(h - t, h, n - n_toxic) + part(n_toxic - t, n - h, n_toxic) + part(n - n_toxic - h + t, n - h, n - n_toxic))
    telling = counts.where("h >= 5").where(ratio >= LEAST_EVIDENCE).select("gram")
    return np.array([x["gram"] for x in telling.collect()], np.int64).view(np.uint64)  # bounded by the examples' texts


def learn(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> Examples:
    """Build the index from labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored); one toxic label outweighs others of its id. At most
    about ``per_label`` examples of each label are taken, by the hash of their ids, and
    each votes for as many labelled rows as it stands for. Document frequencies
    come from all of ``docs``. Without examples every score is 0.5.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {x["toxic"]: x["count"] for x in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, per_label / max(1, totals.get(1, 0)))).otherwise(min(1.0, per_label / max(1, totals.get(0, 0))))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "examples")
    sizes = {x["toxic"]: x["count"] for x in sample.groupBy("toxic").count().collect()}
    n, n_toxic = sum(sizes.values()), sizes.get(1, 0)
    lookup = Lookup(_telling_grams(sample, n, n_toxic) if n else np.zeros(0, np.uint64))

    def frequencies(batches):
        total, held = 0, np.zeros(len(lookup.grams), np.int64)
        for s in (s for b in batches for s in slices(b)):
            held += np.bincount(lookup.counts(s.column("text"))[1], minlength=len(held))
            total += s.num_rows
        yield record(place=np.arange(-1, len(held)), held=np.append(total, held))

    counts = {x["place"]: x["held"] for x in docs.select("text").mapInArrow(frequencies, "place long, held long").groupBy("place").agg(F.sum("held").alias("held")).collect()}
    idf = np.array([math.log((1 + counts[-1]) / (1 + counts[k])) + 1 for k in range(len(lookup.grams))])

    def vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _vectors(lookup, idf, batch.column("text"))
        ends = np.concatenate([[0], np.cumsum([len(g) for g, _ in found])])
        grams, weights = (np.concatenate(x) for x in zip(*found, strict=True))
        return record(doc_id=batch.column("doc_id"), toxic=batch.column("toxic"), grams=binary_column(grams.astype(np.int64), ends), weights=binary_column(weights.astype(np.float32), ends))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = map_slices(sample, vectors, f"doc_id {id_type}, toxic long, grams binary, weights binary").orderBy("toxic", "doc_id").collect()  # bounded by ``per_label``
    votes = {y: totals.get(y, 0) / max(1, sizes.get(y, 0)) for y in (0, 1)}
    blank = [votes[x["toxic"]] * np.array([1 - x["toxic"], x["toxic"]]) for x in rows if not x["grams"]]
    blank = sum(blank, np.array([0.5, 0.5]))
    rows = [x for x in rows if x["grams"]]
    toxic = np.array([x["toxic"] for x in rows], np.float64)
    inverted = index([(np.frombuffer(x["grams"], np.int64), np.frombuffer(x["weights"], np.float32)) for x in rows], len(lookup.grams))
    base_votes = min((v for v in votes.values() if v), default=1.0)
    return Examples(lookup, idf, *inverted, np.array([x["doc_id"] for x in rows]), toxic, np.where(toxic == 1, votes[1], votes[0]), float(blank[1] / blank.sum()), base_votes)


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and evidence, the three nearest examples as (doc_id, toxic, cosine).

    Texts without any known gram, null and empty ones included, get the toxic share
    of labelled texts like them. Each row is scored by its own text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)  # grams and postings of a bounded number of examples
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = shared.value
        found = [x.score(*v) for v in _vectors(x.lookup, x.idf, batch.column("text"))]
        evidence = [[{"doc_id": x.ids[i].item(), "toxic": int(x.toxic[i]), "cosine": float(c)} for i, c in zip(near[:3], cosines[:3], strict=True)] for _, near, cosines in found]
        kind = pa.list_(pa.struct([("doc_id", batch.schema.field("doc_id").type), ("toxic", pa.int32()), ("cosine", pa.float64())]))
        return record(doc_id=batch.column("doc_id"), score=np.array([s for s, _, _ in found], np.float64), evidence=pa.array(evidence, kind))

    return map_slices(docs.select("doc_id", "text"), score, f"doc_id {id_type}, score double, evidence array<struct<doc_id: {id_type}, toxic: int, cosine: double>>")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """A fixed fifth of all ids, kept from learning so that scores can be tested on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0
