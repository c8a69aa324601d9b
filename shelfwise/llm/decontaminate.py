"""Find and remove benchmark passages in training documents.

The windows of all benchmark items are hashed into one small table that every task
holds. Hashes of a document's own windows are looked up in it, and every hit is
compared word by word on the spot, so texts are read once and never shuffled. Only
DataFrame expressions are used: no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import stored

WINDOW = 10
BROADCAST_WINDOWS = 1_000_000  # sent to the tasks at a time; a larger benchmark takes several passes
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters above U+007F, A-Z lower-cased; none for null."""
    parts = F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _windows(of: Column, n: Column) -> Column:
    """(at, n, hash) of every run of ``n`` words, ``at`` counting from 1."""
    place = lambda i: F.struct(i.alias("at"), n.alias("n"), F.xxhash64(F.slice(of, i, n)).alias("hash"))
    return F.when(F.size(of) >= n, F.transform(F.sequence(F.lit(1), F.size(of) - n + 1), place)).otherwise(F.array().cast("array<struct<at: int, n: int, hash: bigint>>"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document repeat a benchmark item.

    An item's windows are its runs of ``window`` words; a shorter item is one
    window, an item without words has none. Returns one row per row of ``docs``:
    doc_id, n_words, hits (array of word ranges (at, n, item_id), ``at`` from 1),
    n_hit (words inside any hit) and items (the distinct item_ids). Null and empty
    texts have no words; rows that repeat a doc_id are judged each by its own text.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("n", F.least(F.size("words"), F.lit(window)))
    items = items.select("item_id", "words", "n", F.explode(_windows(F.col("words"), F.col("n"))).alias("w"))
    known = stored(items.select("w.hash", "w.n", "item_id", F.slice("words", F.col("w.at"), F.col("w.n")).alias("window")).distinct(), "benchmark-windows")
    lengths = [x["n"] for x in known.select("n").distinct().collect()]  # at most ``window`` values
    passes = max(1, -(-known.count() // BROADCAST_WINDOWS))
    # a document's row is known by its id and text; the mark keeps those without any hit
    mark = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("hash")))
    spread = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    found = None
    for k in range(passes):
        some = known.where(F.pmod("hash", F.lit(passes)) == k)
        windows = F.concat(*[_windows(F.col("words"), F.lit(n)) for n in lengths], *([] if k else [mark]))
        looked_up = spread.select("doc_id", "text_hash", "words", F.explode(windows).alias("w")).select("doc_id", "text_hash", "words", "w.*")
        looked_up = looked_up.join(F.broadcast(some), ["hash", "n"], "left")
        sure = (F.col("at") == 0) | (F.slice("words", F.greatest("at", F.lit(1)), F.col("n")) == F.col("window"))
        hit = F.when(F.col("at") > 0, F.struct("at", "n", "item_id"))
        part = looked_up.where(sure).select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), hit.alias("hit"))
        found = part if found is None else found.unionByName(part)
    rows = found.groupBy("doc_id", "text_hash", "n_words").agg(F.count(F.when(F.col("hit").isNull(), 1)).alias("n_rows"), F.collect_set("hit").alias("hits"))
    out = rows.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows")))).select("doc_id", "n_words", "hits")
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda x: F.sequence(x["at"], x["at"] + x["n"] - 1))))
    return out.select("doc_id", "n_words", "hits", F.size(covered).cast("long").alias("n_hit"), F.array_distinct(F.transform("hits", lambda x: x["item_id"])).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; rows with a null doc_id are judged together."""
    dirty = contamination(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.alias("kept").join(dirty.alias("dirty"), F.expr("kept.doc_id <=> dirty.doc_id"), "left_anti")
