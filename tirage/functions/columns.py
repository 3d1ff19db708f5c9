"""Small column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    d = col(den)
    return F.when(d != 0, col(num).cast("double") / d.cast("double"))


def round_money(c: str | Column) -> Column:
    """Round half away from zero to 2 places, as ``decimal(18,2)``."""
    return F.round(col(c), 2).cast("decimal(18,2)")


def pages(n: str, first: int, per_page: int) -> Column:
    """Pages for ``n`` entries: the first page holds ``first``, each next one ``per_page``."""
    return F.expr(f"CAST(1 + ceil(CAST(greatest({n} - {int(first)}, 0) AS DOUBLE) / {int(per_page)}.0D) AS BIGINT)")


def pages_per(n: str, per_page: int) -> Column:
    """``ceil(n / per_page)`` pages; 0 entries give 0 pages."""
    return F.expr(f"CAST(ceil(CAST({n} AS DOUBLE) / {int(per_page)}.0D) AS BIGINT)")


def contains_cyrillic_ve(c: str | Column) -> Column:
    """True when the string holds the Cyrillic letter Ve, upper or lower case."""
    return col(c).ilike("%В%")
