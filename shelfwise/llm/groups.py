"""Helpers for keys that may hold a large share of all rows, and for connected groups.

Intermediate tables go to the shared checkpoint folder, so that a lost executor
costs only its running tasks and no pass over the texts is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import small_batches
from shelfwise.session import work_dir

HOT_KEYS = 1000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return it as read from there."""
    small_batches(df.sparkSession)
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, facts: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined to ``facts``, which has one row per ``key``; ``size`` counts the rows with that key.

    A key that holds more than a thousandth of the rows would fill one task of a
    shuffled join. There are fewer than a thousand such keys whatever the data, so
    their facts are broadcast and only the rest is shuffled. Both inputs are read
    more than once and should be stored tables. Keys must not be null.
    """
    total = facts.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * HOT_KEYS > total
    few = facts.where(hot)
    return rows.join(F.broadcast(few), key).unionByName(
        rows.join(F.broadcast(few.select(key)), key, "left_anti").join(facts.where(~hot), key, "left")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected groups of an undirected graph with long ids: (node, root), root being the smallest id of the group.

    ``edges`` has the columns ``a`` and ``b``. Each round points every node and
    its larger neighbours to the smallest neighbour, then every node to the
    smallest of its smaller ones; the number of rounds grows with the logarithm
    of the longest path. Groups of any size stay spread over all tasks because
    only minima are taken per node.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("n"))
        large = attach(both, least, "a", "n").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = stored(large.where("a <> b").distinct(), "links")
        low = down.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        small = attach(down, low, "a", "n").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
