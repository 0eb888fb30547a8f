"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesforge.config import RWMAPE_EPS, RWMAPE_GAMMA, RWMAPE_LAMBDA


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_at_zero(c="quantity") -> Column:
    """Negative values become 0; null stays null (unlike ``greatest``)."""
    c = col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def month_floor(c="date") -> Column:
    """The first day of the month of a date."""
    return F.trunc(col(c), "month")


def round2(c) -> Column:
    """Two decimals, half to even on the binary value: rint(x * 100) / 100."""
    return F.rint(col(c) * 100) / 100


def safe_div(num, den) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(col(num), col(den))


def series_code(left, right) -> Column:
    """``<market>-<item>``; null if either part is null."""
    return F.concat(col(left), F.lit("-"), col(right))


def level_of_code(c="unique_code") -> Column:
    """A code containing the upper-case text CAT names a category series."""
    return F.when(col(c).contains("CAT"), F.lit("category")).otherwise(F.lit("product"))


def market_of_code(c="unique_code") -> Column:
    """Text before the first hyphen, or the whole code when it has none."""
    c = col(c)
    return F.when(F.instr(c, "-") > 0, F.substring_index(c, "-", 1)).otherwise(c)


def item_of_code(c="unique_code") -> Column:
    """Text after the first hyphen, so hyphenated product codes stay whole."""
    c = col(c)
    pos = F.instr(c, "-")
    return F.when(pos > 0, F.substr(c, pos + 1))


def nan_text(c) -> Column:
    """String form of a value with null written as ``nan``."""
    return F.coalesce(col(c).cast("string"), F.lit("nan"))
