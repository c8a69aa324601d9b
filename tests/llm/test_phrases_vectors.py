"""Collocations, top inner products and whitening against plain versions on small made-up tables."""

from __future__ import annotations

import collections
import random
import re
import string

import numpy as np
import pytest

from shelfwise.llm import collocations, phrase_trie, top_vectors, whitening
from shelfwise.llm.phrase_trie import Node, PhraseTrie

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = "doc_id long, text string, lang string, phrase int, n string"  # the last two clash with result columns
VECTORS = "vec_id long, embedding array<float>"


def plain_collocations(rows, max_words, min_count, share, most):
    found, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, max_words + 1):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= share * f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["the", "of", "Ärger", "new", "York", "city", "a", "co-op", "x\x00y", "über", " "]
    ends = [" ", " ", " ", "\t ", ", ", ".", "\n", "  "]
    out = [(None, None), ("en", None), ("en", ""), (None, " .,\n"), ("en", "word"), ("en", "new york city " * 40)]
    out += [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(1, 120)))) for _ in range(60)]
    return out


@pytest.mark.parametrize("max_words, min_count, share, most", [(3, 10, 50, 2000), (4, 5, 80, 7), (2, 3, 50, 50)])
def test_collocations_match_a_plain_count(spark, texts, max_words, min_count, share, most, monkeypatch):
    docs = spark.createDataFrame([(i, t, lang, 1, "x") for i, (lang, t) in enumerate(texts)], TEXTS).repartition(3)
    got = collocations.collocations(docs, max_words, min_count, share, most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts, max_words, min_count, share, most)


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], TEXTS)).collect() == []


def test_tries_that_burst_and_spill_lose_no_count(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 20)
    rng = np.random.default_rng(1)
    trie, want, got, runs = PhraseTrie(300), collections.Counter(), collections.Counter(), 0

    def take(everything):
        for ids, counts in trie.spill(everything):
            for p, n in zip(ids.tolist(), counts.tolist(), strict=True):
                got[tuple(p)] += n

    for _ in range(60):
        rows = np.minimum(rng.zipf(1.3, (50, 3)), 60)
        want.update(map(tuple, rows.tolist()))
        trie.add(rows.astype(">u4").view("V12").reshape(-1).tolist(), [1] * len(rows))
        assert type(trie.top) is Node or trie.size <= 21
        if trie.size > trie.most:
            take(False)
            runs += 1
            assert trie.size <= 150
    take(True)
    assert runs > 3 and got == want


def test_small_tries_give_the_same_collocations(texts, monkeypatch):
    """With room for a few phrases and words only, tasks spill all the time."""
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in texts], pa.string()), "lang": pa.array([g or "und" for g, _ in texts])})

    def counted(n):
        out = collections.Counter()
        for run in collocations._runs(iter([batch.slice(k, 9) for k in range(0, len(texts), 9)]), n, None):
            phrases = run.column("phrase").to_pylist()
            assert phrases == sorted(phrases, key=str.encode)
            for key in zip(run.column("lang").to_pylist(), phrases, run.column("n_found").to_pylist(), strict=True):
                out[key[:2]] += key[2]
        return out

    want = [counted(n) for n in (1, 2, 3)]
    monkeypatch.setattr(collocations, "MOST_PHRASES", 50)
    monkeypatch.setattr(collocations, "MOST_WORDS", 8)
    assert [counted(n) for n in (1, 2, 3)] == want


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    out = [(i, (rng.normal(size=6) * [3, 1, 1, 1, 0.5, 0.1]).astype(np.float32).tolist()) for i in range(400)]
    out += [(i, [0.5, 0.25, 0.0, 0.0, -1.0, 2.0]) for i in range(400, 460)]  # equal vectors, many ties
    out += [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [float("nan")] * 6), (503, [float("inf")] + [0.0] * 5), (550, [0.0] * 6)]
    return out


def _whole(vectors, scale):
    return {i: [int(np.floor(scale * float(c))) for c in x] for i, x in vectors if x is not None and all(c is not None and np.isfinite(c) for c in x)}


@pytest.mark.parametrize("segment", [32, 4096])
def test_top_products_match_all_products(spark, vectors, segment, monkeypatch):
    monkeypatch.setattr(top_vectors, "CHUNK_QUERIES", 5)
    monkeypatch.setattr(top_vectors, "BLOCK_BYTES", 500)  # several passes
    table = spark.createDataFrame(vectors, VECTORS).repartition(2)
    whole, want = _whole(vectors, 256), []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], x, strict=True)), i) for i, x in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = top_vectors.top_products(table, table.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_lists_are_not_read_to_the_end(monkeypatch):
    """Once good vectors are known, a query stops reading where no other can qualify."""
    rng, depths = np.random.default_rng(0), []
    x = np.floor(rng.normal(size=(4000, 8)) * 50).astype(np.int64)
    read = top_vectors.Segment.read
    monkeypatch.setattr(top_vectors.Segment, "read", lambda self, depth: depths.append(depth) or read(self, depth))
    best = top_vectors.Best(np.arange(20), x[:20], 5)
    for a in range(0, 4000, 1000):
        best.look_through(np.arange(a, a + 1000), x[a : a + 1000])
    assert depths.count(1000) < 4
    scores = x[:20] @ x.T
    scores[np.arange(20), np.arange(20)] = -(10**9)
    for q in range(20):
        order = np.lexsort((np.arange(4000), -scores[q]))[:5]
        assert best.ids[best.query == q].tolist() == order.tolist()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (1, [1.0]), (2, [])], VECTORS)
    got = sorted(map(tuple, top_vectors.top_products(table, table.where("vec_id = 0")).collect()))
    assert got == [(0, 1, 1, 256 * 256), (0, 2, 1, 256 * 256), (0, 3, 2, 0)]
    assert top_vectors.top_products(table, table.where("vec_id = 9")).collect() == []
    assert top_vectors.top_products(table.where("vec_id = 9"), table).collect() == []


def test_whitening_matches_the_covariance(spark, vectors):
    got = whitening.whiten(spark.createDataFrame(vectors, VECTORS).repartition(3), 4).toPandas()
    whole = {i: [c + 1_000_000 for c in x] for i, x in _whole(vectors, 64).items()}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert len(got) == 4 * len(whole) and (got.n == n).all() and got.identity_error.max() < 1e-9
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    for k in range(1, 5):
        part = got[got.component == k].set_index("vec_id")
        want = np.array([(np.array(whole[i]) - sums / n) @ directions[:, -k] / np.sqrt(values[-k]) for i in part.index])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-6
        assert np.allclose(part.explained, values[-k] / values.sum())
        assert part.deviation.to_dict() == {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(whole[i], sums, strict=True)) for i in part.index}


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], VECTORS)
    assert whitening.whiten(same).collect() == []
    assert whitening.whiten(same.where("vec_id = 3")).collect() == []
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0]), (1, [1.0, 2.0])], VECTORS)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in line) == [(1, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0)]
    with pytest.raises(Exception, match="differ in length"):
        whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], VECTORS)).collect()


MATRICES = {
    "random": lambda r: r.normal(size=(100, 12)),
    "graded": lambda r: r.normal(size=(100, 12)) * np.logspace(0, -7, 12),
    "equal values": lambda r: np.linalg.qr(r.normal(size=(12, 12)))[0] * np.repeat([3.0, 2, 1], 4)[:, None],
    "identity": lambda r: np.eye(12),
    "low rank": lambda r: np.repeat(r.normal(size=(50, 4)), 3, axis=1),
    "few rows": lambda r: r.normal(size=(3, 12)),
    "one column": lambda r: r.normal(size=(9, 1)),
}


@pytest.mark.parametrize("kind", MATRICES)
def test_singular_values_and_vectors(kind):
    a = MATRICES[kind](np.random.default_rng(8))
    r = np.linalg.qr(a, mode="r")
    square = np.zeros((a.shape[1], a.shape[1]))
    square[: len(r)] = r
    vectors, values, total = whitening.principal(square, 8)
    want = np.linalg.svd(a, compute_uv=False) ** 2
    rank = min(8, int((want > 1e-20 * want[0]).sum()))
    assert len(values) == rank and np.allclose(values, want[:rank], rtol=1e-9) and np.isclose(total, want.sum())
    assert np.abs(vectors @ vectors.T - np.eye(rank)).max() < 1e-9
    assert np.abs(vectors @ a.T @ a - values[:, None] * vectors).max() < 1e-12 * want[0] * len(a)
