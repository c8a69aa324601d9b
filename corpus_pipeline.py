"""Prepare a training corpus: from raw documents to packed sequences.

Every stage takes the documents its predecessor kept, and its result is written
as Parquet before the next stage reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jobs
from shelfwise.llm.decontaminate import remove_contaminated
from shelfwise.llm.groups import stored
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.repeated_lines import build_index, drop_repeated_lines


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return _without(docs, jobs.score_documents(docs, _table(spark, sf_dir, "labels")).where("predicted = 1"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that five or more documents hold, except in the last of them, and documents left without text by it."""
    kept = drop_repeated_lines(docs, build_index(docs))
    kept = kept.where("n_dropped = 0 or trim(text) <> ''")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> class_id"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return remove_contaminated(docs, _table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in sequences of 2048 tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
