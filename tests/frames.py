"""Small hand-made inputs for the tests, built as DataFrames with the declared schemas."""

from __future__ import annotations

import datetime as dt

from tirage.sources.schemas import SCHEMAS
from tirage.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def tables(spark, **rows) -> Tables:
    """A ``Tables`` over the given rows; every table not given is empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return Tables.from_frames(spark, frames)
