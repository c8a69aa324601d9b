"""Structured Streaming jobs over the append-only sales log.

Every job reads the log folder (or a single log file) as a file stream with
the declared schema, records its progress in a checkpoint folder, and writes
output that a restart can neither lose nor double:

* ingest uses the file sink, whose commit log makes appends exactly once; it can
  also drop copies of sales stored before;
* quarantine and the running totals write each micro-batch into its own
  ``batch_id`` folder, so a batch that is replayed after a crash replaces its
  own earlier output;
* running totals are kept by Spark's streaming aggregation state (durable in
  the checkpoint). No watermark is set, because every row counts however late
  it arrives; each batch emits the keys it changed with their new totals, and
  these changes are merged into a table of all totals from time to time, so
  that reading it costs the same after any number of batches.

Run with ``available_now=True`` (the default) to process everything present
and stop, or ``False`` to keep the query running and return its handle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas
from shelfwise.functions import rule_list
from shelfwise.operators.integrity import sales_rules

BATCH = "batch_id"
MERGED = "_merged"  # Spark passes over folders of such names when it reads the changes beside them
MERGE_EVERY = 20


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _finished_batches(spark: SparkSession, path: str, after: int = -1) -> list[int]:
    """Batches above ``after`` whose folder in ``path`` was written to its end, in order."""
    if not _is_directory(spark, path):
        return []
    fs, hpath = _file_system(spark, path)
    names = [x.getPath().getName() for x in fs.listStatus(hpath)]
    found = sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH}="))
    return [b for b in found if b > after and fs.exists(_file_system(spark, f"{path}/{BATCH}={b}/_SUCCESS")[1])]


# Files per micro-batch: large enough that a big backlog needs few batches, small
# enough that one batch stays a bounded job.
FILES_PER_TRIGGER = 1000


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The sales log as a stream, in file arrival order, with the declared schema.

    ``source`` is a folder the log is appended to, a glob, or a single file.
    """
    path = source
    if "*" not in source and "[" not in source and not _is_directory(spark, source):
        path = f"{source[:-1]}[{source[-1]}]"
    # by default Spark skips files a week older than the newest it has seen
    reader = spark.readStream.schema(schemas.SALES_TRANSACTIONS).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def start_sales_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Append the sales stream to the Parquet table at ``table`` exactly once.

    The appended table keeps arrival order and is not partitioned by date: late
    rows would otherwise leave a small file in an old day's folder on every
    micro-batch. ``reload_tables`` rewrites a table in the date-partitioned
    layout when needed.
    """
    stream = read_sales_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(table), available_now)


def start_unique_sales(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Append every sale of the stream to the Parquet table at ``table`` once, however late a copy of it arrives.

    Rows with one transaction_id are copies, and the first to arrive is stored; within one
    micro-batch that is any of them. All ids seen are kept as the stream's state, without a watermark
    that would forget old ones. The state is held in RocksDB on the executors' disks and saved in
    ``checkpoint``, so it needs no memory in proportion to the log.
    """
    stream = read_sales_stream(spark, source, max_files_per_trigger).dropDuplicates(["transaction_id"])
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start(table)  # takes over the session's settings
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    return _finish(query, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested sales table; only files committed by the stream are read."""
    return spark.read.schema(schemas.SALES_TRANSACTIONS).parquet(table)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its own folder, in place of what an earlier attempt left there, also when it has no rows."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={int(batch_id)}")


def start_sales_quarantine(
    spark: SparkSession,
    source: str,
    medicines: DataFrame,
    clean_table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Route each streamed sales row to the clean table or, with its broken rules, to the quarantine.

    Rules are those of the sales row check plus ``unknown_medicine`` (a non-NULL
    medicine_id absent from ``medicines``). Each input row lands in exactly one
    of the two tables, once.
    """
    known = medicines.select("medicine_id").where(F.col("medicine_id").isNotNull())
    rules = {**sales_rules(), "unknown_medicine": F.col("medicine_id").isNotNull() & ~F.col("_known")}
    columns = schemas.SALES_TRANSACTIONS.fieldNames()

    def route(batch: DataFrame, batch_id: int) -> None:
        # joins of raw rows to the catalog: Spark splits a hot SKU in either
        found = batch.join(known, "medicine_id", "left_semi").withColumn("_known", F.lit(True))
        other = batch.join(known, "medicine_id", "left_anti").withColumn("_known", F.lit(False))
        ruled = found.unionByName(other).withColumn("rules", rule_list(rules)).persist()
        try:
            _write_batch(ruled.where(F.size("rules") == 0).select(*columns), clean_table, batch_id)
            _write_batch(
                ruled.where(F.size("rules") > 0).select("transaction_id", "medicine_id", "rules"),
                quarantine_table,
                batch_id,
            )
        finally:
            ruled.unpersist()

    stream = read_sales_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), available_now)


def read_batches(spark: SparkSession, path: str, columns) -> DataFrame:
    """Rows written by a batch-partitioned job (without the batch column)."""
    return spark.read.parquet(path).select(*columns)


def _start_totals(
    spark: SparkSession, source: str, changes: str, checkpoint: str, available_now: bool, key_cols,
    max_files_per_trigger: int | None,
) -> StreamingQuery:
    stream = read_sales_stream(spark, source, max_files_per_trigger)
    totals = stream.groupBy(*key_cols).agg(
        F.sum("quantity_sold").alias("units"), F.count(F.lit(1)).alias("transactions")
    )

    keys = [c for c in totals.columns if c not in ("units", "transactions")]

    def emit(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, changes, batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merge_totals(batch.sparkSession, changes, keys)

    writer = totals.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = _finish(writer.start(), available_now)
    if available_now:
        merge_totals(spark, changes, keys)
    return query


def latest_totals(spark: SparkSession, changes: str, keys) -> DataFrame:
    """Current running totals: the newest merged table, updated by the few batches written since.

    For each key the values of its latest batch count. Without newer batches the
    merged table is scanned as it is.
    """
    merged = _finished_batches(spark, f"{changes}/{MERGED}")[-1:]
    newer = _finished_batches(spark, changes, *merged)
    columns = [*keys, "units", "transactions"]
    tables = [spark.read.parquet(f"{changes}/{MERGED}/{BATCH}={b}").select(*columns, F.lit(b).alias(BATCH)) for b in merged]
    if merged and not newer:
        return tables[0].select(*columns)
    log = spark.read.option("basePath", changes).parquet(*(f"{changes}/{BATCH}={b}" for b in newer)).select(*columns, BATCH)
    for table in tables:
        log = log.unionByName(table)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct("units", "transactions"), F.col(BATCH)).alias("_t")
    )
    return latest.select(*keys, F.col("_t.units").alias("units"), F.col("_t.transactions").alias("transactions"))


def merge_totals(spark: SparkSession, changes: str, keys) -> None:
    """Write all current totals as one table, named for the last batch in it.

    Readers turn to it once it is complete. Older merged tables and the changes
    they hold are no longer read and can be removed at any time.
    """
    merged = _finished_batches(spark, f"{changes}/{MERGED}")[-1:]
    if newer := _finished_batches(spark, changes, *merged):
        _write_batch(latest_totals(spark, changes, keys), f"{changes}/{MERGED}", newer[-1])


def start_daily_sku_sales(
    spark: SparkSession, source: str, changes: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Maintain units and transactions per (medicine_id, sale_date); late rows update their own day."""
    key_cols = [F.col("medicine_id"), F.col("sale_date")]
    return _start_totals(spark, source, changes, checkpoint, available_now, key_cols, max_files_per_trigger)


def read_daily_sku_sales(spark: SparkSession, changes: str) -> DataFrame:
    return latest_totals(spark, changes, ["medicine_id", "sale_date"])


def start_monthly_sales_by_season(
    spark: SparkSession, source: str, changes: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Maintain units and transactions per ('yyyy-MM', stored season); late rows update their month."""
    key_cols = [F.trunc("sale_date", "MM").alias("month_start"), F.col("season")]
    return _start_totals(spark, source, changes, checkpoint, available_now, key_cols, max_files_per_trigger)


def read_monthly_sales_by_season(spark: SparkSession, changes: str) -> DataFrame:
    totals = latest_totals(spark, changes, ["month_start", "season"])
    return totals.select(
        F.date_format("month_start", "yyyy-MM").alias("month"),
        "season",
        F.col("units").alias("units_sold"),
        F.col("transactions"),
    )


STREAM_SALES_INGEST_SQL = """
SELECT transaction_id, medicine_id, quantity_sold, sale_date, season,
       recorded_at AT TIME ZONE 'UTC' AS recorded_at
FROM sales_transactions
"""

STREAM_UNIQUE_SALES_SQL = """
SELECT DISTINCT transaction_id, medicine_id, quantity_sold, sale_date, season,
       recorded_at AT TIME ZONE 'UTC' AS recorded_at
FROM sales_transactions
"""

STREAM_SALES_QUARANTINE_SQL = """
SELECT transaction_id, medicine_id, rules FROM (
    SELECT transaction_id, medicine_id, list_sort(list_distinct(list_filter([
        CASE WHEN medicine_id IS NULL THEN 'medicine_id_null' END,
        CASE WHEN quantity_sold IS NULL THEN 'quantity_sold_null' END,
        CASE WHEN sale_date IS NULL THEN 'sale_date_null' END,
        CASE WHEN season IS NULL THEN 'season_null' END,
        CASE WHEN quantity_sold <= 0 THEN 'quantity_sold_not_positive' END,
        CASE WHEN season NOT IN ('Winter', 'Spring', 'Summer', 'Monsoon') THEN 'season_unknown' END,
        CASE WHEN medicine_id IS NOT NULL AND medicine_id NOT IN
                  (SELECT medicine_id FROM medicines WHERE medicine_id IS NOT NULL)
             THEN 'unknown_medicine' END
    ], lambda x: x IS NOT NULL))) AS rules
    FROM sales_transactions
) WHERE len(rules) > 0
"""

STREAM_DAILY_SKU_SALES_SQL = """
SELECT medicine_id, sale_date, sum(quantity_sold)::BIGINT AS units, count(*) AS transactions
FROM sales_transactions
GROUP BY medicine_id, sale_date
"""

STREAM_MONTHLY_SALES_BY_SEASON_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS month, season,
       sum(quantity_sold)::BIGINT AS units_sold, count(*) AS transactions
FROM sales_transactions
GROUP BY ALL
"""
