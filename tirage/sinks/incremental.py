"""Incremental load of the sales export into a curated store.

Each run loads the rows that arrived since the last committed run, judged by
``loaded_at``:

* valid rows (every key present) go to ``curated``, partitioned by region,
  supply month and load batch;
* the others go to ``rejects`` with the reason;
* a row is appended to ``progress`` with the batch's ``loaded_at`` range.
  That row is the commit.

Writes replace whole partitions (dynamic overwrite). A run that stops before
its commit is simply run again: the same arrivals give the same batch id and
replace the same partitions, and a batch that was never committed is ignored
by readers. So curated plus rejected rows always equal the input rows, with
repeated bookings kept as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tirage.functions.periods import ts_lit
from tirage.operators.forecast import SALES_KEYS
from tirage.session import work_dir
from tirage.sinks.writers import read_or_none, write_partitioned
from tirage.sources.schemas import OUTLET_SALES
from tirage.sources.tables import read_table

SALES_COLUMNS = tuple(f.name for f in OUTLET_SALES.fields)
CURATED_SCHEMA = T.StructType(OUTLET_SALES.fields + [
    T.StructField("supply_month", T.StringType(), True), T.StructField("load_batch", T.StringType(), True)])
PROGRESS_SCHEMA = T.StructType([
    T.StructField("load_batch", T.StringType(), False),
    T.StructField("low_mark", T.TimestampNTZType(), True),
    T.StructField("high_mark", T.TimestampNTZType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


@dataclass(frozen=True)
class SalesStore:
    """Folders of one curated store."""

    root: str

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"


def committed(spark: SparkSession, store: SalesStore) -> DataFrame | None:
    return read_or_none(spark, store.progress, PROGRESS_SCHEMA)


def high_mark(spark: SparkSession, store: SalesStore):
    prog = committed(spark, store)
    return None if prog is None else prog.agg(F.max("high_mark")).first()[0]


def reject_reason() -> F.Column:
    reason = None
    for c in SALES_KEYS:
        step = F.when(F.col(c).isNull(), F.lit(f"null_{c}"))
        reason = step if reason is None else reason.when(F.col(c).isNull(), F.lit(f"null_{c}"))
    return reason


@dataclass(frozen=True)
class Batch:
    batch_id: str
    low_mark: dt.datetime | None
    high_mark: dt.datetime


def stage_batch(spark: SparkSession, source: DataFrame, store: SalesStore,
                up_to: dt.datetime | None = None) -> Batch | None:
    """Write the rows that arrived after the last commit (and up to ``up_to``), without committing.

    Returns the batch, or None when nothing new has arrived.
    """
    last = high_mark(spark, store)
    pending = source
    if last is not None:
        pending = pending.filter(F.col("loaded_at") > ts_lit(last))
    if up_to is not None:
        pending = pending.filter(F.col("loaded_at") <= ts_lit(up_to))
    high = pending.agg(F.max("loaded_at")).first()[0]
    if high is None:
        return None
    batch = Batch(high.strftime("%Y%m%dT%H%M%S%f"), last, high)
    rows = pending.filter(F.col("loaded_at") <= ts_lit(high)).withColumn("load_batch", F.lit(batch.batch_id))
    reason = reject_reason()
    curated = rows.filter(reason.isNull()).withColumn("supply_month", F.date_format("supply_date", "yyyy-MM"))
    write_partitioned(curated, store.curated, ["region_id", "supply_month", "load_batch"])
    rejected = rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    write_partitioned(rejected, store.rejects, ["load_batch"])
    return batch


def commit_batch(spark: SparkSession, store: SalesStore, batch: Batch) -> None:
    """Record the batch's ``loaded_at`` range; from now on readers see its rows."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(batch.batch_id, batch.low_mark, batch.high_mark, now)], PROGRESS_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(store.progress)


def load_batch(spark: SparkSession, source: DataFrame, store: SalesStore,
               up_to: dt.datetime | None = None) -> str | None:
    """Load and commit the rows that arrived after the last commit; returns the batch id or None."""
    batch = stage_batch(spark, source, store, up_to)
    if batch is None:
        return None
    commit_batch(spark, store, batch)
    return batch.batch_id


def read_curated(spark: SparkSession, store: SalesStore) -> DataFrame:
    """The curated rows of committed batches, in the export's columns."""
    prog = committed(spark, store)
    cur = read_or_none(spark, store.curated, CURATED_SCHEMA)
    if prog is None or cur is None:
        return spark.createDataFrame([], OUTLET_SALES)
    batches = prog.select("load_batch").distinct()
    return cur.join(batches, "load_batch", "left_semi").select(*SALES_COLUMNS)


def read_rejects(spark: SparkSession, store: SalesStore) -> DataFrame:
    prog = committed(spark, store)
    rej = read_or_none(spark, store.rejects, T.StructType(
        OUTLET_SALES.fields + [T.StructField("reason", T.StringType(), True),
                               T.StructField("load_batch", T.StringType(), True)]))
    if prog is None or rej is None:
        return spark.createDataFrame([], OUTLET_SALES).withColumn("reason", F.lit(None).cast("string"))
    return rej.join(prog.select("load_batch").distinct(), "load_batch", "left_semi").drop("load_batch")


# Arrival cut-offs of the standing load run: the export as it stood at each
# half-year, then everything.
ARRIVAL_CUTOFFS = (dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1),
                   dt.datetime(2026, 1, 1), None)


def run_incremental_sales_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load what has arrived since the last run into the folder ``store``; returns its curated rows.

    Without a folder a new one is made, so everything is loaded.
    """
    sales = SalesStore(store or work_dir(spark, "sales_store"))
    source = read_table(spark, root, "outlet_sales")
    for cutoff in ARRIVAL_CUTOFFS:
        load_batch(spark, source, sales, cutoff)
    return read_curated(spark, sales)
