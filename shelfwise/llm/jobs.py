"""One job per corpus operation over a folder of tables, with production parameters.

Each takes a session and the ``root`` folder holding ``documents``, ``labels``,
``pages``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``, runs one operator on whole
tables and returns compact columns: ids, counts and digests of what it found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import collocations, decontaminate, exact_duplicates, near_duplicates, packing, repeated_lines, secret_scan, shards, token_files, top_vectors, toxicity, url_reputation, whitening
from shelfwise.llm.tokens import tokenizer_json
from shelfwise.session import work_dir

SHARDS, SEQUENCE = 40, 2048
END_OF_DOCUMENT = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt into 40 shards of nearly equal bytes."""
    dealt = shards.assign_shards(_table(spark, root, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Documents tokenised and packed into sequences of 2048 tokens, with a checksum of each piece."""
    return pack_documents(_table(spark, root, "documents"), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    pieces = packing.encode_pieces(docs, tokenizer_json("byte_bpe_50k.json", tokenizers), SEQUENCE)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The document that stands for each document's text."""
    return exact_duplicates.exact_duplicates(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned without a held-out fifth of the labels."""
    return score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    out = F.coalesce(toxicity.held_out(F.col("doc_id")), F.lit(False))
    examples = toxicity.learn(docs, labels.where(~out))
    scored = toxicity.score_toxicity(docs, examples)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials, keys and tokens in every document, with counts and a digest of those of the general kinds."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    general = [rule.kind for rule in secret_scan.GENERAL_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(general))
    return found.select("doc_id", *map(count, general), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, root: str, out: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Documents written as compact token files and read back, with a checksum of each document's ids."""
    path = f"{out or work_dir(spark, 'token-files')}/tokens"
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_json("word_bpe_49k.json", tokenizers), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page allowed or blocked by rule or by its host's reputation.

    A page's outcome is the label stored under its id: bad if toxic or of low quality, by any of its labels.
    """
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality")).alias("bad")
    outcomes = _table(spark, root, "labels").select(F.col("doc_id").alias("page_id"), bad).groupBy("page_id").agg(F.max("bad").alias("bad"))
    return url_reputation.judge_urls(_table(spark, root, "pages"), outcomes)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that five or more of them hold."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    kept = repeated_lines.drop_repeated_lines(docs, repeated_lines.build_index(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    found = decontaminate.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of highest inner product with every fiftieth vector."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return top_vectors.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose two or three words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's first 16 whitened components."""
    return whitening.whiten(_table(spark, root, "embeddings").select("vec_id", "embedding"))
