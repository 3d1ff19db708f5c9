"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirage.session import materialize


def total_before(df: DataFrame, group: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name`` added: the sum of ``value`` over the earlier rows of the same group.

    The rows are sorted once over all tasks, so a group with very many rows is spread
    over several parts of the sort. A total is that of the group's earlier parts, from a
    table of one row per group and part, plus that of the earlier rows of its own part.
    """
    sort = [*(F.col(c).asc_nulls_first() for c in group), *order]
    # Written once, so that both uses see the same parts even if a task is run again.
    placed = materialize(df.orderBy(*sort).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*group, "_part").agg(F.sum(value).alias("_sum")).select(
        *(F.col(c).alias(f"_{c}") for c in group), F.col("_part").alias("_of_part"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group] + [F.col("_part") == F.col("_of_part")]
    return own.join(parts, same).select(*df.columns, (F.col("_earlier") + F.col("_inside")).alias(name))
