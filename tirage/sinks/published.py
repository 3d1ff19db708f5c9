"""A table that is published region by region, in versions.

Every publication writes its rows to a folder of its own and then commits: one
small file names the new version of every region it computed. Readers look up
the last committed version of each region and read those rows only. So they see a
region's old rows or its new ones, never a mixture and never none; a run that stops
before its commit leaves nothing that readers would see; and a region computed
without rows disappears. Superseded versions stay in place for readers that have
begun, and can be removed by the retention rules of the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tirage.functions.periods import ts_lit
from tirage.sinks.writers import read_or_none, write_partitioned

COMMITS = T.StructType([
    T.StructField("region_id", T.LongType(), True),
    T.StructField("version", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


@dataclass(frozen=True)
class PublishedTable:
    """Folders of one published table."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"


def current_versions(spark: SparkSession, table: PublishedTable) -> DataFrame:
    """The last committed ``version`` of every ``region_id``."""
    commits = read_or_none(spark, table.commits, COMMITS)
    if commits is None:
        commits = spark.createDataFrame([], COMMITS)
    return commits.groupBy("region_id").agg(
        F.max_by("version", F.struct("committed_at", "version")).alias("version"))


def stage_version(rows: DataFrame, table: PublishedTable) -> str:
    """Write the rows of some regions without committing them; returns the version."""
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    write_partitioned(rows, f"{table.rows}/version={version}", ["region_id"])
    return version


def commit_version(spark: SparkSession, table: PublishedTable, version: str, regions=None) -> None:
    """Make a version the current one of the ``regions`` computed, also of those without rows.

    Without ``regions`` all were computed: those with rows and those published before.
    """
    if regions is None:
        staged = read_or_none(spark, f"{table.rows}/version={version}", COMMITS["region_id"])
        computed = current_versions(spark, table).select("region_id")
        computed = computed if staged is None else computed.union(staged).distinct()
    else:
        computed = spark.createDataFrame([(r,) for r in regions], "region_id long").distinct()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # One file, so that readers see all regions change at once.
    (computed.select("region_id", F.lit(version).alias("version"), ts_lit(now).alias("committed_at"))
     .coalesce(1).write.mode("append").parquet(table.commits))


def publish(rows: DataFrame, table: PublishedTable, regions=None) -> None:
    """Replace the computed ``regions`` (default all) by ``rows``."""
    commit_version(rows.sparkSession, table, stage_version(rows, table), regions)


def read_published(spark: SparkSession, table: PublishedTable, schema: T.StructType) -> DataFrame:
    """The table as committed now; later publications do not change what is returned."""
    current = [tuple(r) for r in current_versions(spark, table).collect()]  # a row per region
    stored = read_or_none(spark, table.rows, T.StructType([*schema.fields, COMMITS["version"]]))
    if not current or stored is None:
        return spark.createDataFrame([], schema)
    known = spark.createDataFrame(current, "region_id long, version string")
    return (stored.where(F.col("version").isin(sorted({v for _, v in current})))
            .join(F.broadcast(known), ["region_id", "version"], "left_semi").select(*schema.names))
