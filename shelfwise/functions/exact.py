"""Exact arithmetic for money and rounded ratios.

Money is computed on decimals (list prices carry at most two places) and
rounded half up; ratios of integers are rounded half away from zero with
integer arithmetic. Both are exact, so results do not depend on how rows are
split across partitions, and only the final value is turned into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for list prices and unit costs.
PRICE = "decimal(20,4)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_dec(c: Column | str) -> Column:
    """A double price as an exact decimal (the shortest decimal form of the double)."""
    return col(c).cast(PRICE)


def money(c: Column) -> Column:
    """Round an exact decimal amount half up to 2 places and return it as a double."""
    return F.round(c, 2).cast("double")


def round_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` for integer columns, rounded half away from zero to ``places``.

    Exact for any bigint inputs: the whole part and the remainder are divided as
    integers. NULL when ``den`` is 0 or either side is NULL.
    """
    n, d = col(num).cast("long"), F.nullif(col(den).cast("long"), F.lit(0).cast("long"))
    top, bottom = F.abs(n).cast("decimal(19,0)"), F.abs(d).cast("decimal(19,0)")
    whole = F.call_function("div", top, bottom)
    scaled = (top % bottom) * F.lit(2 * 10**places) + bottom
    part = F.call_function("div", scaled, bottom * F.lit(2)).cast("decimal(9,0)") * F.lit(Decimal(1).scaleb(-places))
    value = (whole.cast("decimal(20,0)") + part).cast("double")
    return F.when(F.signum(n) * F.signum(d) < 0, -value).otherwise(value)


def dec_lit(x) -> Column:
    """A Python number as an exact literal: a bigint when whole, else a decimal (0.5 stays 0.5)."""
    d = Decimal(str(x))
    if d == d.to_integral_value() and not isinstance(x, str):
        return F.lit(int(d)).cast("long")
    _, digits, exp = d.as_tuple()
    scale = max(0, -exp)
    precision = max(len(digits), scale + 1)
    return F.lit(str(d)).cast(f"decimal({min(38, precision + 1)},{scale})")
