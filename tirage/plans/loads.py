"""Loading jobs: flattened line tables, the published forecast and quality counts.

These jobs write their result under a folder and return the table read back,
so what a caller sees is exactly what readers of the folder see.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.config import ForecastParams
from tirage.operators import quality
from tirage.plans.forecast import FORECAST_COLUMNS, replenishment_forecast
from tirage.session import work_dir
from tirage.sinks.published import PublishedTable, publish, read_published
from tirage.sinks.writers import read_back, write_counts, write_partitioned
from tirage.sources import Tables
from tirage.sources.nested import RECEIPT_LINE_COLUMNS, receipt_lines, sack_lines

SACK_LINE_COLUMNS = ("sack_id", "line_no", "dispatch_id", "issue_id", "qty", "sent_at", "retail")


@dataclass
class SackLinesLoad:
    lines: DataFrame
    unknown_dispatch: DataFrame


def sack_lines_load(tables: Tables) -> SackLinesLoad:
    """Sack lines with their dispatch's date and retail flag, and the lines whose dispatch is unknown.

    The dispatch fields are joined at sack grain, before the contents are
    opened, so the join moves one row per sack rather than one per line.
    """
    d = tables.dispatches.select(F.col("id").alias("dispatch_id"), "sent_at", "retail", F.lit(True).alias("_d"))
    s = tables.sacks.join(d, "dispatch_id", "left")
    lines = sack_lines(s, carry=("sent_at", "retail", "_d"))
    return SackLinesLoad(lines=lines.select(*SACK_LINE_COLUMNS),
                         unknown_dispatch=lines.filter(F.col("_d").isNull()).select(*SACK_LINE_COLUMNS))


def write_sack_lines(lines: DataFrame, target: str) -> None:
    """Sack lines partitioned by dispatch month (``unknown`` for lines without a date)."""
    month = F.coalesce(F.date_format("sent_at", "yyyy-MM"), F.lit("unknown"))
    write_partitioned(lines.withColumn("dispatch_month", month), target, ["dispatch_month"])


def write_receipt_lines(lines: DataFrame, target: str) -> None:
    """Receipt lines partitioned by invoice month (``unknown`` for undated invoices)."""
    month = F.coalesce(F.date_format("invoice_date", "yyyy-MM"), F.lit("unknown"))
    write_partitioned(lines.withColumn("invoice_month", month), target, ["invoice_month"])


def publish_forecast_view(forecast: DataFrame, name: str = "replenishment_forecast") -> None:
    """Publish the forecast to other sessions of the same application as a global temporary view."""
    forecast.createOrReplaceGlobalTempView(name)


# --- jobs: (spark, folder of input tables) -> DataFrame -------------------------

def run_sack_lines_flatten(spark: SparkSession, root: str, reports: str | None = None) -> DataFrame:
    """The sack lines as loaded; those of unknown dispatches are also written to ``unknown_dispatch``
    under ``reports`` (a new working folder if not given)."""
    target = work_dir(spark, "sack_lines")
    reports = reports or work_dir(spark, "sack_line_reports")
    load = sack_lines_load(Tables(spark, root))
    write_sack_lines(load.lines, target)
    load.unknown_dispatch.write.mode("overwrite").parquet(f"{reports}/unknown_dispatch")
    return read_back(spark, target, load.lines.schema)


def run_receipt_lines_flatten(spark: SparkSession, root: str) -> DataFrame:
    target = work_dir(spark, "receipt_lines")
    lines = receipt_lines(Tables(spark, root).receipts)
    write_receipt_lines(lines, target)
    return read_back(spark, target, lines.select(*RECEIPT_LINE_COLUMNS).schema)


def run_publish_forecast(spark: SparkSession, root: str, target: str | None = None,
                         params: ForecastParams = ForecastParams(), regions=None) -> DataFrame:
    """Publish the forecast of ``regions`` (default all) in the folder ``target``; returns the whole table.

    Without a folder a new one is made.
    """
    table = PublishedTable(target or work_dir(spark, "forecast"))
    forecast = replenishment_forecast(Tables(spark, root), params, regions)
    publish(forecast, table, regions)
    return read_published(spark, table, forecast.select(*FORECAST_COLUMNS).schema)


def run_sales_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    counts = quality.sales_quality(t.outlet_sales, t.post_offices, t.publications, t.issues)
    target = work_dir(spark, "sales_quality")
    write_counts(counts, target)
    return spark.read.parquet(target).select("check_name", "n_rows")


def run_dispatch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    counts = quality.dispatch_quality(t.dispatches, t.sacks, t.receipts, t.issues, t.send_points)
    target = work_dir(spark, "dispatch_quality")
    write_counts(counts, target)
    return spark.read.parquet(target).select("check_name", "n_rows")
