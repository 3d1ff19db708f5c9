"""Table writers shared by the jobs.

Every writer takes the target folder as an argument. Replacing writes use
dynamic partition overwrite, so only the partitions present in the new data
are replaced, each as a whole, when the job commits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.utils import AnalysisException


def write_partitioned(df: DataFrame, target: str, partition_cols, replace: bool = True) -> None:
    """Write ``df`` under ``target`` partitioned by ``partition_cols``.

    With ``replace`` the partitions present in ``df`` are replaced completely
    and all others are left as they are; rerunning the same write gives the
    same table.
    """
    writer = df.write.partitionBy(*partition_cols)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(target)


def read_back(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read a written table with the writer's column order and types, also of partition columns."""
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def read_or_none(spark: SparkSession, path: str, schema: StructType | StructField) -> DataFrame | None:
    """A written table, or None if nothing has been written there yet."""
    try:
        return spark.read.schema(schema if isinstance(schema, StructType) else StructType([schema])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_counts(counts: DataFrame, target: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Append quality counts with the run's time; returns what was written."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamped = counts.withColumn("run_at", F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz"))
    stamped.coalesce(1).write.mode("append").parquet(target)
    return stamped


def write_report(report: DataFrame, target: str) -> None:
    """Write a small ordered report as one file, keeping its row order."""
    report.coalesce(1).write.mode("overwrite").parquet(target)
