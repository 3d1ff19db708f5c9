"""Streaming upkeep of the workload report.

Dispatches, sacks and receipts arrive as file streams in any order; the
catalogues are static. Three queries take them in, each at a cost that grows with
what has arrived and not with the history:

* ``lines`` joins sacks to the dispatches of the period as streams. Whichever comes
  first waits in the join's state. Every sack is opened once, when both are there,
  and its lines are summed up per dispatch and issue;
* ``items`` keeps the received quantity and lightest weight of every item;
* ``dispatches`` stores the dispatches of the period.

What a line counts for also depends on the rest of its manifest and on its item's class,
which later arrivals can change. So these are applied when the report is read, to the
sums. There is no watermark: rows count however late they arrive. Offsets and state
survive restarts in the folder of the stream.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tirage.config import NormsParams
from tirage.functions.columns import ratio
from tirage.operators import norms as op
from tirage.plans.norms import NormsPlan, norms_periods
from tirage.session import work_dir
from tirage.sources.schemas import SCHEMAS
from tirage.sources.tables import Tables
from tirage.streaming.sales import latest_per_key, start_changelog, stream_path

STREAMED = ("dispatches", "sacks", "receipts")
# Sums of a dispatch's lines of one issue.
LINE_SUMS = ("rows", "sack_share", "qty", "checked_qty", "sleeve", "pickpk", "pkinpick", "pickex", "exinpick",
             "pack4comis")


def placed_sacks(sacks: DataFrame, dispatches: DataFrame, params: NormsParams) -> DataFrame:
    """Sacks with the manifest of their dispatch; both sides can be streams."""
    periods = norms_periods(params)
    known = op.period_dispatches(dispatches, periods).select(F.col("id").alias("dispatch_id"), "manifest_id")
    lines = op.lines_with_checks(F.col("contents"), F.col("checks"), periods.start_expr(), periods.end_expr())
    return sacks.select("dispatch_id", lines.alias("lines")).join(known, "dispatch_id")


def line_sums(placed: DataFrame, issues: DataFrame, params: NormsParams) -> DataFrame:
    """The lines of some sacks, summed up per dispatch and issue.

    ``n_lines`` counts all lines, as the shares of a dispatch and its manifest do. The
    measures count a line once for every check that found its issue, as the report does.
    """
    catalogue = issues.select(F.col("id").alias("issue_id"), "weight_grams", "pack_size", F.lit(True).alias("_known"))
    lines = placed.where(F.size("lines") > 0).select(
        "dispatch_id", "manifest_id", ratio(F.lit(1), F.size("lines")).alias("sack_share"), F.inline("lines"))
    times = F.lit(1) if params.dedupe else F.greatest(F.coalesce(F.size("checked"), F.lit(1)), F.lit(1))
    measures = {"rows": F.lit(1), "sack_share": F.col("sack_share"), "qty": F.col("qty"),
                "sleeve": op.line_weights("qty", "weight_grams")["sleeve"], **op.pick_breakdown("qty", "pack_size")}
    sums = {name: F.sum(F.when(F.col("_known"), value * times)) for name, value in measures.items()}
    sums["checked_qty"] = F.sum(F.when(F.col("_known"), op.summed_check(F.col("checked"))))
    return lines.join(catalogue, "issue_id", "left").groupBy("manifest_id", "dispatch_id", "issue_id").agg(
        F.count("*").alias("n_lines"), *(sums[name].alias(name) for name in LINE_SUMS))


def workload_stream(spark: SparkSession, root: str, base: str, params: NormsParams = NormsParams(),
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    landing: str | None = None) -> list[StreamingQuery]:
    """Start the three queries, which keep their state and results under ``base``.

    ``root`` holds the static catalogues. The streamed kinds arrive as folders of files under
    ``landing/<kind>/`` when ``landing`` is given, else they are the tables under ``root``.
    With ``available_now`` the queries take in what has arrived and stop.
    """
    static = Tables(spark, root)

    def arriving(name: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{landing.rstrip('/')}/{name}/*" if landing else stream_path(root, name))

    def write_lines(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a stop replaces its own sums.
        line_sums(batch, static.issues, params).write.mode("overwrite").parquet(f"{base}/lines/batch={batch_id}")

    def write_dispatches(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/dispatches/batch={batch_id}")

    periods = norms_periods(params)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    received = op.received_items(arriving("receipts"), static.issues, static.publications, periods, params)
    return [
        start_changelog(received, f"{base}/items", f"{base}/checkpoint/items", available_now),
        *(rows.writeStream.option("checkpointLocation", f"{base}/checkpoint/{name}").foreachBatch(write)
          .trigger(**trigger).start() for name, rows, write in (
            ("dispatches", op.period_dispatches(arriving("dispatches"), periods), write_dispatches),
            ("lines", placed_sacks(arriving("sacks"), arriving("dispatches"), params), write_lines)))]


class StreamedNorms(NormsPlan):
    """The workload plan over what the stream has stored, with summed lines in place of single ones."""

    def __init__(self, spark: SparkSession, root: str, base: str, params: NormsParams = NormsParams()):
        super().__init__(Tables(spark, root), params)
        self.spark, self.base = spark, base

    @cached_property
    def dispatches(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["dispatches"]).parquet(f"{self.base}/dispatches")

    @cached_property
    def items(self) -> DataFrame:
        keys = op.item_keys(self.params)
        log = latest_per_key(self.spark, f"{self.base}/items", keys, ["qty", "weight", "_last"])
        return op.classify_items(op.items_of_period(log, self.periods, self.params), self.params)

    @cached_property
    def sums(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/lines").drop("batch")

    @cached_property
    def psacks(self) -> DataFrame:
        return self.sums.groupBy("dispatch_id", "manifest_id").agg(F.sum("n_lines").alias("n_lines"))

    @cached_property
    def facts_full(self) -> DataFrame:
        issues = self.tables.issues.select(F.col("id").alias("issue_id"), "weight_grams",
                                           F.coalesce("main_id", "id").alias("item_id"))
        items = self.items.select("retail", "item_id", "short", "large_run", "flyer")
        return (self.sums.drop("manifest_id").join(self.dispatch_rows, "dispatch_id").join(issues, "issue_id")
                .join(items, ["retail", "item_id"]).withColumns({
                    "manifest_share": F.col("manifest_share") * F.col("rows"),
                    "dispatch_share": F.col("dispatch_share") * F.col("rows"),
                    "product": op.product_class("retail", "flyer", "large_run")}))


def current_report(spark: SparkSession, root: str, base: str, params: NormsParams = NormsParams()) -> DataFrame:
    """The report of everything that the stream has taken in."""
    return StreamedNorms(spark, root, base, params).report()


def run_streaming_workload_norms(spark: SparkSession, root: str, base: str | None = None,
                                 params: NormsParams = NormsParams()) -> DataFrame:
    """Take in what has arrived; state and results stay in the folder ``base``, so the next run goes on from there."""
    base = base or work_dir(spark, "workload_stream")
    for query in workload_stream(spark, root, base, params):
        query.awaitTermination()
    return current_report(spark, root, base, params)
