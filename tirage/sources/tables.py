"""Readers for the input tables, one Parquet dataset per table under a root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tirage.sources.schemas import SCHEMAS

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of table ``name`` from ``df``."""
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    Filters and projections applied later are pushed into this scan by
    Catalyst, so callers never need to prune columns by hand.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to every table under ``root``: ``Tables(spark, root).dispatches``.

    ``Tables.from_frames`` wraps DataFrames that come from elsewhere (catalog
    tables, another format); they are conformed to the declared schemas.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        t = cls(spark, None)
        for name, df in frames.items():
            t.__dict__[name] = conform(df, name)
        return t

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS and self.root is not None:
            df = read_table(self.spark, self.root, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return TABLE_NAMES
