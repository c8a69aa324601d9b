"""CSV in and out: raw catalog deliveries and report exports.

Exports follow RFC 4180: a header line, a comma between fields, and double
quotes around any field holding a comma, quote or line break (inner quotes
doubled). Leading and trailing spaces are kept, NULL is an empty field and
numbers are written in plain decimal, never in exponent form, so an export
reads back to the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed UTF-8 catalog delivery with every field as text.

    Columns are found by header name, in any order; case and a unit in brackets
    don't matter, so ``price(₹)`` is ``price``. Further columns are ignored and a
    missing one is an error. Missing fields read as empty text. Fields may hold line
    breaks, so each file is read by one task: deliver large catalogs as many files,
    all with the same header.
    """
    raw = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "false").csv(path)
    found = {re.sub(r"\s*\(.*\)\s*$", "", c).strip().lower(): c for c in reversed(raw.columns)}
    if missing := [c for c in schemas.CATALOG_FEED_COLUMNS if c not in found]:
        raise ValueError(f"the delivery {path!r} has no column {', '.join(missing)}")
    return raw.select(*[F.coalesce(F.col(f"`{found[c]}`"), F.lit("")).alias(c) for c in schemas.CATALOG_FEED_COLUMNS])


def plain_number(c: Column) -> Column:
    """A double as plain decimal text, all digits of its shortest form kept (Spark writes exponents from 1e7 and below 1e-3)."""
    short = c.cast("string")
    part = lambda k: F.regexp_extract(short, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", k)
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    exponent = F.when(part(4) != "", part(4)).otherwise("0").cast("int")
    before = exponent + 1
    large = F.when(F.length(digits) <= before, F.rpad(digits, before, "0")).otherwise(
        F.concat(F.substring(digits, F.lit(1), before), F.lit("."), F.substring(digits, before + 1, F.length(digits)))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -before), digits)
    return F.when(F.contains(short, F.lit("E")), F.concat(part(1), F.when(exponent < 0, small).otherwise(large))).otherwise(short)


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = plain_number(c.cast("double"))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as a headed CSV folder at ``path``, replacing an earlier export.

    ``single_file`` writes one part file; use it only for bounded results such as
    top-k reports. A row whose only column is NULL would be an empty line, which
    CSV readers skip, so export at least one non-NULL key column. Spark commits the folder at job end (``_SUCCESS``), so a
    stopped write never leaves a half-visible export behind a rerun.
    """
    out = _as_text(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


# Marks a quoted empty field while reading, so empty text and NULL stay apart.
_EMPTY_MARK = "\u001e"


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` back with the report's schema.

    An empty unquoted field is NULL and a quoted empty field (``""``) is empty
    text, as written.
    """
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
