"""Scans of the stored tables and ad-hoc SQL views over them.

A table lives at ``<root>/<name>.parquet`` (one file or a directory of part
files). Scans use the declared schema, so no footer inference runs and Parquet
only decodes the columns a report projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.sources.swap import current_path, replace_tables


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table (stored table or raw catalog delivery) under ``root``.

    Columns come back in declared order, also for a table partitioned by a
    column (Spark would otherwise list the partition column last).
    """
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(current_path(spark, root, f"{name}.parquet")).select(*schema.fieldNames())


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Scan several tables; by default the four stored tables."""
    names = list(schemas.STORED_TABLES) if names is None else list(names)
    return {n: read_table(spark, root, n) for n in names}


# Tables stored partitioned on a column: filters on it prune whole folders at scan time.
PARTITION_COLUMNS = {"sales_transactions": "sale_date"}


def _write_files(df: DataFrame, path: str, name: str, mode: str) -> None:
    """Write one table's files; the sales log in date folders, sized by adaptive execution.

    Rebalancing on the date gives each task a few days, and splits a busy day by
    its size, so neither the number of tasks nor any salt has to be chosen.
    """
    column = PARTITION_COLUMNS.get(name)
    if column:
        df.hint("rebalance", column).write.mode(mode).partitionBy(column).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Replace tables under ``root``, all of them or none; they may be computed from the ones they replace."""
    spark = next(iter(tables.values())).sparkSession
    replace_tables(spark, root, {f"{n}.parquet": lambda path, n=n, df=df: _write_files(df, path, n, "error") for n, df in tables.items()})


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write a table under ``root`` in the layout ``read_table`` expects; a failed overwrite leaves the old table."""
    if mode == "overwrite":
        write_tables({name: df}, root)
    else:
        _write_files(df, table_path(root, name), name, mode)
    return table_path(root, name)


def append_table(df: DataFrame, root: str, name: str) -> str:
    """Append rows to a table under ``root`` (bulk load of a batch of rows)."""
    return write_table(df.select(*schemas.ALL_TABLES[name].fieldNames()), root, name, mode="append")


def init_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the four stored tables under ``root`` as empty typed tables, replacing any contents.

    Returns one row per table (table_name, n_columns), as read back from ``root``.
    """
    for name, schema in schemas.STORED_TABLES.items():
        write_table(spark.createDataFrame([], schema), root, name)
    rows = [(name, len(read_table(spark, root, name).columns)) for name in schemas.STORED_TABLES]
    return spark.createDataFrame(rows, "table_name string, n_columns bigint")


_VIEW_COLUMNS = T.StructType(
    [
        T.StructField("view_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("ordinal", T.LongType()),
    ]
)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Expose each table to ad-hoc SQL as a temporary view under its own name.

    Returns one row per view column (view_name, column_name, data_type, ordinal),
    read back from the registered views, so ``spark.sql("select count(*) from
    inventory")`` and similar queries run against the stored rows.
    """
    rows = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        for i, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString(), i))
    return spark.createDataFrame(rows, _VIEW_COLUMNS)


# Columns of the four views as the SQL catalog lists them, with type names in Spark's spelling.
REGISTER_VIEWS_SQL = """
SELECT table_name AS view_name, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp'
                      ELSE lower(data_type) END AS data_type,
       ordinal_position::BIGINT AS ordinal
FROM information_schema.columns
WHERE table_name IN ('medicines', 'inventory', 'sales_transactions', 'supplier_offers')
"""
