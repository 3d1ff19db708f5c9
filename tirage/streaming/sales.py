"""Streaming upkeep of the issue-level sales and the title prices.

Both are running aggregates over the sales export read as a file stream.
There is no watermark: a booking counts however late it arrives, and state is
bounded instead by the forecast period filter (issue sales) or by the number
of (region, title) pairs (prices).

Each micro-batch emits the keys it changed (update mode) into its own folder
of a change log, written with overwrite so that a batch replayed after a
restart replaces its own output. Readers take the latest value per key. The
checkpoint keeps offsets and aggregation state across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.config import ForecastParams
from tirage.functions.periods import forecast_periods
from tirage.operators.forecast import DEC6, SALES_KEYS, period_sales
from tirage.session import work_dir
from tirage.sources.schemas import OUTLET_SALES


def stream_path(root: str, name: str) -> str:
    """Stream source path of one table under ``root``.

    The bracket makes it a glob, which the file stream source accepts for a
    single-file table as well as for a folder of arriving files.
    """
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(OUTLET_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def issue_sales_aggregate(stream: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    """Running sums per issue-level key over final bookings of the forecast period."""
    periods = forecast_periods(params.as_of, (params.shift,), params.legacy_year)
    return (period_sales(stream, periods).groupBy(*SALES_KEYS)
            .agg(F.sum("received").alias("received_sum"), F.sum("sold").alias("sold_sum")))


def title_price_aggregate(stream: DataFrame) -> DataFrame:
    """Running maximum price per (region, title)."""
    return (stream.filter(F.col("region_id").isNotNull() & F.col("title_id").isNotNull())
            .groupBy("region_id", "title_id").agg(F.max("retail_price").alias("price")))


def _changelog_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    return write


def start_changelog(agg: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Run an aggregate stream into a change log; returns the streaming query.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it keeps running until stopped.
    """
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(target)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_per_key(spark: SparkSession, target: str, keys, values) -> DataFrame:
    """Current value of each key: the row of its latest batch in the change log."""
    log = spark.read.parquet(target)
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def current_issue_sales(spark: SparkSession, target: str) -> DataFrame:
    """Issue sales as the batch job states them, from the change log."""
    cur = latest_per_key(spark, target, SALES_KEYS, ["received_sum", "sold_sum"])
    return cur.select(*SALES_KEYS, F.col("received_sum").cast(DEC6).alias("received"),
                      (-F.col("sold_sum")).cast(DEC6).alias("sold"))


def current_title_price(spark: SparkSession, target: str) -> DataFrame:
    return latest_per_key(spark, target, ["region_id", "title_id"], ["price"])


def run_streaming_issue_sales(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Take in what has arrived; state and results stay in the folder ``base``, so the next run goes on from there."""
    base = base or work_dir(spark, "issue_sales_stream")
    q = start_changelog(issue_sales_aggregate(read_sales_stream(spark, stream_path(root, "outlet_sales"))),
                        f"{base}/log", f"{base}/checkpoint")
    q.awaitTermination()
    return current_issue_sales(spark, f"{base}/log")


def run_streaming_title_price(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Take in what has arrived; state and results stay in the folder ``base``, so the next run goes on from there."""
    base = base or work_dir(spark, "title_price_stream")
    q = start_changelog(title_price_aggregate(read_sales_stream(spark, stream_path(root, "outlet_sales"))),
                        f"{base}/log", f"{base}/checkpoint")
    q.awaitTermination()
    return current_title_price(spark, f"{base}/log")
