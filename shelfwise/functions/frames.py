"""DataFrame-level helpers: ordered cuts and rule lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    """Sort by ``order`` and keep the first ``limit`` rows (all rows when None).

    With a limit Spark plans a per-partition top-k followed by one small merge
    (``TakeOrderedAndProject``), so no full sort or single-task shuffle happens.
    """
    ordered = df.orderBy(*order)
    return ordered if limit is None else ordered.limit(int(limit))


def rule_list(rules: dict[str, Column]) -> Column:
    """Ascending, distinct names of the rules whose condition holds.

    A NULL condition counts as not broken. The result is an empty array for a
    clean row, so callers keep rows with ``size(rules) > 0``.
    """
    flagged = [F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


# Results of at most this many rows are sent to every task when they are joined.
BROADCAST_ROWS = 100_000


def bounded(df: DataFrame, n_rows: int) -> DataFrame:
    """``df``, known to have at most ``n_rows`` rows, with a broadcast hint unless that is too many."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df
