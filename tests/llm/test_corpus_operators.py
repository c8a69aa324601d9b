"""Corpus operators against brute force on small documents, odd rows included.

All texts, credentials and addresses are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, exact_duplicates, jobs, near_duplicates, packing, repeated_lines, secret_scan, shards, token_files, toxicity, url_reputation
from shelfwise.llm.cuckoo import CuckooFilter
from shelfwise.llm.groups import attach, components
from shelfwise.llm.tokens import Encoder, tokenizer_json

SCHEMA = "doc_id long, text string, part int, size string"  # the last two clash with names used inside
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(rng, n):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    line = "This line of a licence is repeated in many of the documents."
    base = prose(rng, 300)
    out = [None, "", " \t\n ", "word", "Zwei  Wörter", prose(rng, 30_000)]
    out += [prose(rng, rng.randint(5, 200)) for _ in range(30)]
    out += [base] * 20 + [base.replace(" ", "\n", k) for k in range(1, 4)]
    out += [base[: -10 * k] + prose(rng, k) for k in range(1, 25)]
    out += [f"{prose(rng, 8)}\n  {line.upper()}\t\n{prose(rng, 8)}\n{line}" for _ in range(7)]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "x") for i, t in texts]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def test_encoding_cuttings_equals_encoding_whole_texts():
    rng = random.Random(3)
    parts = [*"abzAZ09  \n\n\t'’.,!?-_%$*(){}<>|&\"", "é", "×", "÷", "\u00a0", "\u2003", "\u0301", "\u3000", "中", "🙂", "\u212a", "İ", "'s", "'ll", "<|endoftext|>", "\r\n", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = Encoder(tokenizer_json(name))
        ids, at = encoder.encode(pa.array(texts))
        whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert all(w.ids == ids[a:b].tolist() for w, a, b in zip(whole, at[:-1], at[1:], strict=True))


def test_shards_are_balanced_and_whole(docs, none, texts):
    found = shards.assign_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in texts]
    size = {i: len((t or "").encode()) + 16 for i, t in texts}
    assert all(r.size == size[r.doc_id] and r.text_crc32 == zlib.crc32((texts[r.doc_id][1] or "").encode()) for r in found)
    by = collections.defaultdict(list)
    for r in found:
        by[r.shard].append(r)
    assert all(sorted(r.slot for r in rs) == list(range(len(rs))) for rs in by.values())
    target = sum(size.values()) / 4
    assert all(abs(sum(r.size for r in rs) - target) <= max(size.values()) for rs in by.values())
    assert shards.assign_shards(none, 4).count() == 0


def test_shards_split_a_text_that_fills_several(spark):
    same = spark.createDataFrame([(i, "copy") for i in range(1000)], "doc_id long, text string")
    assert sorted(r["count"] for r in shards.assign_shards(same, 8).groupBy("shard").count().collect()) == [125] * 8


def test_packing_places_every_token_once(docs, none, texts):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    encode = Encoder(tokenizer).tokenizer.encode
    pieces = packing.encode_pieces(docs, tokenizer, 256)
    found = packing.pack(pieces, 256).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, t in texts:
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == np.array([*encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert all(r.length == 256 for r in own[1:]) and [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    for rs in by_sequence.values():
        rs.sort(key=lambda r: r.offset)
        assert [r.offset for r in rs] == [sum(x.length for x in rs[:k]) for k in range(len(rs))] and sum(r.length for r in rs) <= 256
    least = max(-(-sum(r.length for r in found) // 256), sum(r.length > 128 for r in found))  # two longer than half never share
    assert len(by_sequence) <= 1.01 * least + 1
    assert packing.pack(packing.encode_pieces(none, tokenizer, 256), 256).count() == 0


def test_crossover_keeps_every_length_and_takes_full_sequences():
    rng = random.Random(2)
    lengths = [rng.randint(1, 60) for _ in range(400)]
    a = packing.best_fit(lengths, 100)
    b = packing.best_fit(sorted(lengths, reverse=True), 100)
    child = packing.crossover(a, b, 100, rng)
    assert sorted(x for s in child for x in s) == sorted(lengths)
    assert all(sum(s) <= 100 for s in child)


@pytest.mark.parametrize("seed", range(3))
def test_search_beats_best_fit_where_lengths_fill_only_together(seed):
    rng = random.Random(seed)
    lengths = []
    for _ in range(200):  # three lengths each that fill a sequence, so 200 sequences are enough
        a = rng.randint(780, 1000)
        b = rng.randint((2048 - a) * 2 // 5, (2048 - a) // 2)
        lengths += [a, b, 2048 - a - b]
    plain = packing.best_fit(sorted(lengths, reverse=True), 2048)
    sizes = list(collections.Counter(lengths).items())
    elites = [packing.evolve(sizes, 2048, [], island) for island in range(3)]
    found = packing.evolve(sizes, 2048, elites, 9)
    assert sorted(x for s in found for x in s) == sorted(lengths) and all(sum(s) <= 2048 for s in found)
    assert len(plain) >= 214 and len(found) <= 208


def test_exact_duplicates(docs, none, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts}
    groups = collections.defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    for i, r in rows_of(exact_duplicates.exact_duplicates(docs)).items():
        same = groups[normal[i]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), i == min(same))
        assert r.text_sha256 == hashlib.sha256(normal[i].encode()).hexdigest()
    assert exact_duplicates.exact_duplicates(none).count() == 0


def test_colliding_chunk_identifiers_are_noticed(docs):
    assert exact_duplicates.verified(docs)
    assert not exact_duplicates.verified(docs, bits=0)
    with pytest.raises(RuntimeError):
        exact_duplicates.exact_duplicates(docs, bits=0)


def test_chunks_follow_the_content():
    rng = random.Random(4)
    text = prose(rng, 20_000)
    cut = lambda t: {t.encode()[a:b] for (ends,) in [exact_duplicates.chunk_ends(*exact_duplicates.normalized(pa.array([t])))] for a, b in zip([0, *ends], ends, strict=False)}
    before, after = cut(text), cut("A new beginning. " + text)
    assert len(before) > 10 and len(before - after) <= 2


def test_toxicity_is_learned_and_held_out(spark, none):
    rng = random.Random(6)
    rows = [(i, f"{prose(rng, 40)} {'zounderkite ' * (i % 4 == 0)}{prose(rng, 40)}") for i in range(600)]
    rows += [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)] + [(600, None)], "doc_id long, toxic int")
    scored = rows_of(jobs.score_documents(docs, labels))
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored.values())
    assert all(scored[i].predicted == (i % 4 == 0) for i in range(500, 600))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in scored.items())
    assert all(e.toxic == 1 for e in scored[500].evidence)
    assert jobs.score_documents(none, labels).count() == 0
    assert {r.score for r in jobs.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_block_search_finds_the_nearest_examples():
    rng = np.random.default_rng(1)
    weights = (rng.random((40, 630)) * (rng.random((40, 630)) < 0.1)).astype(np.float32)
    vectors = [(np.flatnonzero(w), w[w > 0]) for w in weights.T]
    index = toxicity.Examples(None, None, *toxicity.index(vectors, 40), None, None, None, 0.5, 1.0)
    for _ in range(50):
        grams = rng.choice(40, 5, replace=False)
        query = rng.random(5).astype(np.float32)
        found, cosines = index.nearest(grams, query)
        assert np.allclose(cosines, np.sort(query @ weights[grams])[::-1][: toxicity.NEIGHBOURS], atol=1e-5)
        assert np.allclose(cosines, query @ weights[grams][:, found], atol=1e-5)


def test_secrets_equal_a_full_scan(spark):
    rng = random.Random(8)
    parts = ["password", "PassWD", "to\u212aen", "TOKEN", "api_key", "apikey", "secret", "=", ": ", "'", '"', " ", "AKIA", "ABCDEF0123456789", "deadbeef01234567", "é", "x.y", "\n"]
    texts = [None, "", *("".join(rng.choices(parts, k=12)) for _ in range(1500))]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
    found = rows_of(secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, t in enumerate(texts):
        t = t or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16]
        assert [(s.start, s.kind, s.end) for s in found[i].spans] == [(a, ("assign", "access", "hex")[k], b) for a, k, b in sorted(want)]


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [frozenset({b"aki", b"kia"})]
    assert secret_scan.trigram_query("[0-9a-f]+") is None
    assert secret_scan.trigram_query("abcd|x") is None
    assert set(secret_scan.trigram_query("ab_?cd(?:efg)?")) == {frozenset({b"abc", b"bcd"}), frozenset({b"abc", b"bcd", b"cde", b"def", b"efg"}), frozenset({b"ab_", b"b_c", b"_cd"}), frozenset({b"ab_", b"b_c", b"_cd", b"cde", b"def", b"efg"})}


def test_coding_numbers_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 3, 4, 1001):
        numbers = (rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        assert (token_files.decode(token_files.code(numbers), n) == numbers).all()


def test_token_files_round_trip(spark, docs, texts, none, scratch):
    tokenizer = tokenizer_json("word_bpe_49k.json")
    encode = Encoder(tokenizer).tokenizer.encode
    token_files.write_token_files(docs, f"{scratch}/tokens", tokenizer, 1)
    found, start = rows_of(token_files.read_token_files(spark, f"{scratch}/tokens")), 0
    for i, t in texts:
        ids = [*encode(t or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(none, f"{scratch}/none", tokenizer, 1)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_url_rules_and_reputation(spark):
    urls = {
        1: ("http://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("http://a.example.net/de/", "a.example.net", "/de/", "net/", "block"),
        3: ("https://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
        4: ("https://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        5: ("x://É.org/fr/a://b", "É.org", "/fr/a://b", "org/fr/", "allow"),
        6: (None, "", "", None, "allow"),
        7: ("no scheme", "", "", None, "allow"),
        8: ("http://b.net?q=/", "b.net", "", None, "allow"),
    }
    pages = [(i, u[0]) for i, u in urls.items()] + [(i, f"http://bad.shop/{i}") for i in range(100, 160)] + [(i, f"http://good.info/{i}") for i in range(200, 260)]
    bad = [(i, int(i < 200)) for i in (*range(100, 150), *range(200, 250))] + [(6, None)]
    found = rows_of(url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(bad, "page_id long, bad int")), "page_id")
    for i, (_, *want) in urls.items():
        r = found[i]
        assert [r.host, r.path, r.rule] == want[:3] and (r.rule is None or r.verdict == want[3])
    assert {found[i].verdict for i in range(100, 160)} == {"block"} and {found[i].verdict for i in range(200, 260)} == {"allow"}


def test_near_duplicates_equal_brute_force(docs, none, texts):
    grams = {}
    for i, t in texts:
        w = words(t)
        grams[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    found = rows_of(near_duplicates.near_duplicates(docs, recall=0.999999))
    links = {i: {j for j in grams if j != i and grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])} for i in grams}
    for i, own in links.items():
        assert found[i].n_links == len(own)
        group, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - group
            group |= new
        assert found[i].class_id == min(group)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_large_buckets_are_compared_in_blocks(docs, monkeypatch):
    whole = rows_of(near_duplicates.near_duplicates(docs))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
    assert rows_of(near_duplicates.near_duplicates(docs)) == whole


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.9):
        b, r = near_duplicates.bands_for(similarity, 0.99)
        assert 1 - (1 - similarity**r) ** b >= 0.99 and b * r <= near_duplicates.MOST_HASHES


def without_repeated_lines(texts, min_docs=5):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)
    holders = collections.defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    gone = lambda i, k: len(holders.get(k, ())) >= min_docs and i != max(holders[k])
    return {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, key(x))) for i, t in texts}


def test_repeated_lines_and_their_reversal(docs, none, texts):
    index = repeated_lines.build_index(docs)
    kept = repeated_lines.drop_repeated_lines(docs, index)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {i: r.text for i, r in rows_of(kept).items()} == without_repeated_lines(texts)
    assert all(r.n_lines == (texts[i][1] or "").count("\n") + 1 for i, r in rows_of(kept).items())
    some = [x for x in texts if x[0] % 3]
    less = repeated_lines.delete_documents(index, docs.where("doc_id % 3 = 0"))
    assert {i: r.text for i, r in rows_of(repeated_lines.drop_repeated_lines(docs.where("doc_id % 3 <> 0"), less)).items()} == without_repeated_lines(some)
    again = repeated_lines.add_documents(less, docs.where("doc_id % 3 = 0"))
    assert sorted(again.counts.collect()) == sorted(index.counts.collect())
    assert {i: r.text for i, r in rows_of(repeated_lines.drop_repeated_lines(docs, again)).items()} == without_repeated_lines(texts)
    assert repeated_lines.drop_repeated_lines(none, repeated_lines.build_index(none)).count() == 0


def test_cuckoo_filter_forgets_deleted_keys():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(20_000)]
    held = CuckooFilter.for_keys(5000)
    held.add(keys[:10_000])
    assert held.has(keys[:10_000]).all() and held.has(keys[10_000:]).mean() < 0.01
    held.remove(keys[:5000])
    held = CuckooFilter.load(*held.dump())
    assert held.has(keys[5000:10_000]).all() and held.has(keys[:5000]).mean() < 0.01


def test_contamination_equals_brute_force(spark, docs, none, texts):
    long = words(texts[5][1])
    items = [(1, " ".join(long[100:125]).upper()), (2, "Zwei, Wörter!"), (3, "word"), (4, None), (5, "..."), (10, " ".join(long[110:140])), (6, "nowhere to be found in any of these few documents at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for k, t in items:
        w = words(t)
        for a in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[a : a + 10])].add(k)
    found = rows_of(decontaminate.contamination(docs, benchmark))
    for i, t in texts:
        w, hit, which = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for a in range(len(w) - n + 1):
                if (x := tuple(w[a : a + n])) in windows:
                    hit.update(range(a, a + n))
                    which |= windows[x]
        assert (found[i].n_words, found[i].n_hit, set(found[i]["items"])) == (len(w), len(hit), which)
    clean = {r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, r in found.items() if not r.n_hit} and 5 not in clean
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(none, benchmark).count() == 0


def test_connected_groups_and_hot_keys(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 140), 100)}
    rows = spark.createDataFrame([(i, "hot" if i % 2 else f"k{i}") for i in range(3000)], "i long, k string")
    facts = rows.groupBy("k").agg(F.count("*").alias("n"))
    assert all(r.n == (1500 if r.k == "hot" else 1) for r in attach(rows, facts, "k", "n").collect()) and attach(rows, facts, "k", "n").count() == 3000


@pytest.mark.parametrize("job", [jobs.balanced_shards, jobs.packed_sequences, jobs.exact_copies, jobs.toxicity_scores, jobs.secret_spans, jobs.token_ids, jobs.url_verdicts, jobs.near_copies, jobs.unrepeated_lines, jobs.benchmark_hits])
def test_jobs_cover_tables_with_nulls_and_repeats(spark, data_dir, job):
    table = "pages" if job is jobs.url_verdicts else "documents"
    n = spark.read.parquet(f"{data_dir}/odd/{table}.parquet").count()
    found = job(spark, f"{data_dir}/odd").count()
    assert found > n if job is jobs.packed_sequences else found == n


def test_grams_are_word_beginnings_and_parts_of_long_words():
    texts = ["Go, réeuxment  a", None, "", "abcdefgh", "!"]
    found, rows = toxicity._grams(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, rows[:-1], rows[1:], strict=True):
        want = set()
        for word in "".join(c if c.isalnum() else " " for c in (text or "").lower()).split():
            word = word.encode()
            want |= {(b" " + word)[: toxicity.GRAM_BYTES].ljust(toxicity.GRAM_BYTES, b"\0")}
            want |= {word[i : i + toxicity.GRAM_BYTES] for i in range(len(word) - toxicity.GRAM_BYTES + 1)}
        assert {int(g).to_bytes(toxicity.GRAM_BYTES, "big") for g in found[a:b] if g} == want
