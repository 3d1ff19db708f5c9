"""Reporting periods and how rows are assigned to them.

A job can run over one period or over several at once. With several, every
dated row is tagged with the key of each period that contains it (a row can
fall in more than one), the key becomes part of every grouping and join, and
all periods are computed in one pass over the data instead of one job per
period.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping the day to the month's length."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def as_datetime(value: dt.date | dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value


def forecast_period(as_of, shift: int = 0, legacy_year: bool = False) -> tuple[dt.datetime, dt.datetime]:
    """The sales period of a forecast run: three months from the 15th.

    The period starts on the 15th of the month ``4 + shift`` months before
    ``as_of`` and ends three months later, exclusive. The start year is the
    start month's own year. ``legacy_year=True`` takes the year from the date
    three months before ``as_of`` instead, which puts runs early in the year
    twelve months ahead; it exists only to reproduce old published numbers.
    """
    day = as_datetime(as_of).date()
    start_month = add_months(day, -4 - shift)
    year = add_months(day, -3).year if legacy_year else start_month.year
    start = dt.datetime(year, start_month.month, 15)
    end = as_datetime(add_months(start.date(), 3))
    return start, end


@dataclass(frozen=True)
class Periods:
    """A set of periods, each ``(key, start, end)``.

    ``key_col`` names the column that carries the period key when there is
    more than one period; a single period uses no key column at all.
    ``closed`` makes the end bound inclusive.
    """

    bounds: tuple[tuple[object, dt.datetime, dt.datetime], ...]
    key_col: str | None = None
    key_type: str = "int"

    @property
    def keys(self) -> list[str]:
        return [self.key_col] if self.key_col else []

    def shifted(self, start_delta: dt.timedelta = dt.timedelta(0)) -> "Periods":
        """The same periods with every start moved by ``start_delta``."""
        return Periods(tuple((k, s + start_delta, e) for k, s, e in self.bounds),
                       self.key_col, self.key_type)

    def start_expr(self) -> Column:
        """The start of the row's period: a literal, or looked up by the key column."""
        return self._bound_expr(1)

    def end_expr(self) -> Column:
        """The end of the row's period: a literal, or looked up by the key column."""
        return self._bound_expr(2)

    def _bound_expr(self, i: int) -> Column:
        if not self.key_col:
            return ts_lit(self.bounds[0][i])
        pairs = []
        for b in self.bounds:
            pairs += [F.lit(b[0]).cast(self.key_type), ts_lit(b[i])]
        return F.element_at(F.create_map(*pairs), F.col(self.key_col))

    def tag(self, df: DataFrame, col: str, closed: bool = False) -> DataFrame:
        """Keep rows of ``df`` whose ``col`` lies in a period, tagged by its key.

        The overall span is applied first as a plain literal filter so that it
        reaches the Parquet scan; only then is a row matched to its periods.
        """
        c = F.col(col)
        lo = min(s for _, s, _ in self.bounds)
        hi = max(e for _, _, e in self.bounds)
        span = (c >= ts_lit(lo)) & ((c <= ts_lit(hi)) if closed else (c < ts_lit(hi)))
        df = df.filter(span)
        if not self.key_col:
            return df
        cands = F.array(*[
            F.struct(F.lit(k).cast(self.key_type).alias("k"), ts_lit(s).alias("s"), ts_lit(e).alias("e"))
            for k, s, e in self.bounds
        ])

        def inside(p):
            return (c >= p["s"]) & ((c <= p["e"]) if closed else (c < p["e"]))

        tagged = df.withColumn("_period", F.explode(F.filter(cands, inside)))
        return (tagged.withColumn(self.key_col, F.col("_period")["k"])
                .drop("_period"))


def single(start: dt.datetime, end: dt.datetime) -> Periods:
    return Periods(((None, start, end),))


def forecast_periods(as_of, shifts=(0,), legacy_year: bool = False, key_col: str | None = None) -> Periods:
    """Forecast periods for several shifts; ``key_col`` is required for more than one."""
    bounds = tuple((s, *forecast_period(as_of, s, legacy_year)) for s in shifts)
    if len(bounds) > 1 and not key_col:
        raise ValueError("several periods need a key column")
    return Periods(bounds, key_col, "int")


def month_periods(year: int, months=range(1, 13), key_col: str = "month") -> Periods:
    """Calendar months of ``year``, each from its first day to the next month's first day."""
    bounds = []
    for m in months:
        start = dt.datetime(year, m, 1)
        end = as_datetime(add_months(start.date(), 1))
        bounds.append((start.date().isoformat(), start, end))
    return Periods(tuple(bounds), key_col, "date")
