"""The dispatch workload norms, end to end, and the jobs built on them.

``build_norms`` composes :mod:`tirage.operators.norms` and
:mod:`tirage.operators.paperwork` into one lazy plan whose centre is the
line-level fact table. ``workload_report`` groups the facts into the report;
its grouping columns are a parameter, so the standard report, the split by
document type and the per-dispatch trace share one definition.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tirage.config import NormsParams
from tirage.functions.columns import contains_cyrillic_ve
from tirage.functions.periods import Periods, month_periods, single
from tirage.operators import norms as op
from tirage.operators import paperwork as pw
from tirage.operators.approx import approx_distinct
from tirage.session import work_dir
from tirage.sinks.writers import write_report
from tirage.sources import Tables
from tirage.sources.nested import sack_lines

REPORT_GROUP = ("rettype", "product", "sort")
MEASURES = ("f16_totcnt", "checked_totcnt", "inv_totcnt", "sack_totcnt", "pickpk_totcnt", "pkinpick_totcnt",
            "pickex_totcnt", "exinpick_totcnt", "pack4comis_totcnt", "out_wt", "sleeve_kg", "f16_paper",
            "itemcnt")
FACT_COLUMNS = ("sack_id", "line_no", "dispatch_id", "manifest_id", "issue_id", "retail", "large_run", "flyer",
                "product", "sort", "doc_type", "pickup", "rettype", "manifest_share", "dispatch_share",
                "sack_share", "total_pages", "weight_grams", "qty", "sleeve", "line_kg", "pickpk", "pkinpick",
                "pickex", "exinpick", "pack4comis", "checked_qty")


class NormsPlan:
    """The workload plan for one period, or several keyed periods, one lazy step at a time.

    Each attribute is one intermediate, built on first use, so a job that
    needs only the routing or the item classes builds only those.
    """

    def __init__(self, tables: Tables, params: NormsParams = NormsParams(), periods: Periods | None = None):
        self.tables = tables
        self.params = params
        self.periods = periods or norms_periods(params)
        self.keys = self.periods.keys

    @cached_property
    def dispatches(self) -> DataFrame:
        return op.period_dispatches(self.tables.dispatches, self.periods)

    @cached_property
    def items(self) -> DataFrame:
        t = self.tables
        return op.classify_items(op.active_items(t.receipts, t.issues, t.publications, self.periods, self.params,
                                                 self.keys), self.params)

    @cached_property
    def psacks(self) -> DataFrame:
        return op.period_sacks(self.tables.sacks, self.dispatches, self.keys)

    @cached_property
    def manifest_shares(self) -> DataFrame:
        return op.manifest_shares(self.psacks, self.keys)

    @cached_property
    def dispatch_shares(self) -> DataFrame:
        return op.dispatch_shares(self.psacks, self.keys)

    @cached_property
    def routing(self) -> DataFrame:
        return op.shipment_routing(self.dispatches, self.tables.send_points, self.tables.routes, self.keys)

    @cached_property
    def form_pages(self) -> DataFrame:
        return pw.form_pages(self.routing, self.tables.form_links, self.keys, self.params.dedupe)

    @cached_property
    def paperwork(self) -> DataFrame:
        return pw.manifest_paperwork(self.form_pages, self.keys)

    @cached_property
    def checks(self) -> DataFrame:
        return op.period_weight_checks(self.tables.sacks, self.periods)

    @cached_property
    def sort_types(self) -> DataFrame:
        return op.retail_sort_type(self.dispatches, self.tables.send_points, self.tables.sort_links,
                                   self.params.as_of, self.keys)

    @cached_property
    def dispatch_rows(self) -> DataFrame:
        """Everything known per period dispatch: shares, sort type, paper, sorting mode, document type."""
        keys = self.keys
        d = self.dispatches.select(*keys, F.col("id").alias("dispatch_id"), "manifest_id", "retail", "number",
                                   "channel_type_id")
        d = (d.join(self.dispatch_shares, [*keys, "dispatch_id"], "left")
             .join(self.sort_types.withColumnRenamed("sort_type_id", "rettype"), [*keys, "dispatch_id"], "left")
             .join(self.manifest_shares.withColumnRenamed("share", "manifest_share"), [*keys, "manifest_id"],
                   "left")
             .join(self.paperwork, [*keys, "manifest_id"], "left"))
        zero = F.lit(0).cast("bigint")
        cols = {name: F.coalesce(F.col(name), zero) for name in (*pw.FORM_COLUMNS, "total_pages")}
        cols.update({
            "sort": op.sort_mode("number"),
            "doc_type": op.doc_type("number"),
            "pickup": op.pickup("channel_type_id", self.params.self_pickup_types),
        })
        return d.withColumns(cols)

    @cached_property
    def lines(self) -> DataFrame:
        """Sack lines of period dispatches with their item class, their measures and the quantities ``checked``."""
        keys = self.keys
        sacks = self.tables.sacks.select(F.col("id").alias("sack_id"), "dispatch_id", "contents", "checks")
        s = sacks.join(self.dispatch_rows, "dispatch_id")
        matched = op.lines_with_checks(F.col("contents"), F.col("checks"), self.periods.start_expr(),
                                       self.periods.end_expr())
        n = F.size("contents")
        s = s.select("sack_id", *self.dispatch_rows.columns,
                     F.when(n > 0, F.lit(1.0) / n.cast("double")).alias("sack_share"), matched.alias("_lines"))
        s = s.select("*", F.inline("_lines")).drop("_lines")
        issues = self.tables.issues.select(F.col("id").alias("issue_id"), "weight_grams", "pack_size",
                                           F.coalesce("main_id", "id").alias("item_id"))
        it = self.items.select(*keys, "retail", "item_id", "short", "large_run", "flyer")
        lines = s.join(issues, "issue_id").join(it, [*keys, "retail", "item_id"])
        cols = {"product": op.product_class("retail", "flyer", "large_run")}
        cols.update(op.line_weights("qty", "weight_grams"))
        cols.update(op.pick_breakdown("qty", "pack_size"))
        return lines.withColumns(cols)

    @cached_property
    def products(self) -> DataFrame:
        """The product class of every line, from its dispatch's retail flag and its item alone."""
        keys = self.keys
        d = self.dispatches.select(*keys, F.col("id").alias("dispatch_id"), "retail")
        lines = sack_lines(self.tables.sacks.join(d, "dispatch_id"), carry=(*keys, "retail"))
        issues = self.tables.issues.select(F.col("id").alias("issue_id"), F.coalesce("main_id", "id").alias("item_id"))
        return (lines.join(issues, "issue_id").join(self.items, [*keys, "retail", "item_id"])
                .select(*keys, "sack_id", "line_no", "short",
                        op.product_class("retail", "flyer", "large_run").alias("product")))

    @cached_property
    def facts_full(self) -> DataFrame:
        """One row per line and matching period check of its sack (or one row without a check)."""
        if self.params.dedupe:
            return self.lines.withColumn("checked_qty", op.summed_check(F.col("checked"))).drop("checked")
        return self.lines.select("*", F.explode_outer("checked").alias("checked_qty")).drop("checked")

    @property
    def facts(self) -> DataFrame:
        return self.facts_full.select(*self.keys, *FACT_COLUMNS)

    def report(self, by=REPORT_GROUP) -> DataFrame:
        return workload_report(self.facts_full, by, self.keys)


def norms_periods(params: NormsParams) -> Periods:
    return single(params.beg, params.end)


def build_norms(tables: Tables, params: NormsParams = NormsParams(), periods: Periods | None = None) -> NormsPlan:
    """The workload plan for one period, or for several keyed periods."""
    return NormsPlan(tables, params, periods)


def workload_report(facts: DataFrame, by=REPORT_GROUP, keys=()) -> DataFrame:
    """Workload per group of the fact table.

    Lines whose document type is missing or carries the Cyrillic Ve are not
    counted. Groups use the raw sort type, which is shown with null as 0, so
    null and 0 stay two rows. Shares are summed, so each dispatch, sack and
    manifest adds up to at most one across the report.
    """
    agg = report_measures(facts, by, keys)
    shown = [F.coalesce(F.col("rettype"), F.lit(0)).cast("int").alias("rettype") if c == "rettype" else F.col(c)
             for c in by]
    return (agg.orderBy(*keys, F.coalesce(F.col("rettype"), F.lit(0)), F.col("rettype").asc_nulls_first(),
                        *[F.col(c).asc_nulls_first() for c in by if c != "rettype"])
            .select(*keys, *shown, *MEASURES))


def report_measures(facts: DataFrame, by=REPORT_GROUP, keys=()) -> DataFrame:
    """The report's measures per group, with the raw (possibly null) sort type, unordered."""
    kept = facts.filter(F.col("doc_type").isNotNull() & ~contains_cyrillic_ve("doc_type"))
    agg = kept.groupBy(*keys, *by).agg(
        F.sum("manifest_share").alias("f16_totcnt"),
        F.sum("checked_qty").cast("bigint").alias("checked_totcnt"),
        F.sum("dispatch_share").alias("inv_totcnt"),
        F.sum("sack_share").alias("sack_totcnt"),
        F.sum("pickpk").cast("bigint").alias("pickpk_totcnt"),
        F.sum("pkinpick").cast("bigint").alias("pkinpick_totcnt"),
        F.sum("pickex").cast("bigint").alias("pickex_totcnt"),
        F.sum("exinpick").cast("bigint").alias("exinpick_totcnt"),
        F.sum("pack4comis").alias("pack4comis_totcnt"),
        F.sum(F.lit(0.001) * F.col("weight_grams") * F.col("qty")).alias("out_wt"),
        F.sum("sleeve").alias("_sleeve"),
        F.sum(F.col("total_pages") * F.col("manifest_share")).alias("f16_paper"),
        F.countDistinct("issue_id").alias("itemcnt"),
    )
    return agg.withColumn("sleeve_kg", F.lit(0.0175) * F.col("sack_totcnt") + F.col("_sleeve")).drop("_sleeve")


def workload_trend(tables: Tables, year: int = 2025, params: NormsParams = NormsParams()) -> DataFrame:
    """Month-on-month change of every report measure per group, one row per month, group and measure.

    ``previous`` is the group's value in the calendar month before (null in
    January or when the group had no lines that month); ``change`` is the
    difference. Groups keep the raw sort type, so null and 0 stay apart.
    """
    plan = build_norms(tables, params, month_periods(year))
    agg = report_measures(plan.facts_full, REPORT_GROUP, plan.keys)
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in MEASURES)
    long = agg.select("month", *REPORT_GROUP, F.expr(f"stack({len(MEASURES)}, {pairs}) AS (measure, value)"))
    w = Window.partitionBy(*REPORT_GROUP, "measure").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_value = F.lag("value").over(w)
    previous = F.when(prev_month == F.add_months(F.col("month"), -1), prev_value)
    out = long.withColumn("previous", previous).withColumn("change", F.col("value") - F.col("previous"))
    return (out.orderBy("month", F.coalesce(F.col("rettype"), F.lit(0)), F.col("rettype").asc_nulls_first(),
                        F.col("product").asc_nulls_first(), F.col("sort").asc_nulls_first(), "measure")
            .select("month", F.coalesce(F.col("rettype"), F.lit(0)).cast("int").alias("rettype"), "product", "sort",
                    "measure", "value", "previous", "change"))


def paper_by_form(facts: DataFrame, keys=()) -> DataFrame:
    """Sheets of each form allocated to the report groups by manifest share."""
    kept = facts.filter(F.col("doc_type").isNotNull() & ~contains_cyrillic_ve("doc_type"))
    agg = kept.groupBy(*keys, *REPORT_GROUP).agg(
        *[F.sum(F.col(name) * F.col("manifest_share")).alias(name) for name in pw.FORM_COLUMNS])
    return (agg.orderBy(*keys, F.coalesce(F.col("rettype"), F.lit(0)), F.col("rettype").asc_nulls_first(),
                        F.col("product").asc_nulls_first(), F.col("sort").asc_nulls_first())
            .select(*keys, F.coalesce(F.col("rettype"), F.lit(0)).cast("int").alias("rettype"), "product", "sort",
                    *pw.FORM_COLUMNS))


def approx_workload_itemcnt(facts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct items per report group, exact for small counts.

    Groups are the report's raw keys, so the null and 0 sort types stay apart.
    """
    kept = facts.filter(F.col("doc_type").isNotNull() & ~contains_cyrillic_ve("doc_type"))
    counts = approx_distinct(kept, list(REPORT_GROUP), "issue_id", "approx_itemcnt", lg_k)
    return counts.select(F.coalesce(F.col("rettype"), F.lit(0)).cast("int").alias("rettype"), "product", "sort",
                         "approx_itemcnt")


def monthly_workload_norms(tables: Tables, year: int = 2025, params: NormsParams = NormsParams()) -> DataFrame:
    """The report for each month of ``year`` in one pass, months carried as a key."""
    periods = month_periods(year)
    return build_norms(tables, params, periods).report()


# --- jobs: (spark, folder of input tables) -> DataFrame -------------------------

STANDING = NormsParams()


def _run(spark: SparkSession, root: str, params: NormsParams = STANDING) -> NormsPlan:
    return build_norms(Tables(spark, root), params)


def run_active_items(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).items.select("retail", "short", "item_id", "qty", "weight")


def run_classify_items(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).items


def run_manifest_shares(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).manifest_shares


def run_shipment_routing(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).routing


def _form(spark, root, params, form_id) -> DataFrame:
    return pw.one_form(_run(spark, root, params).form_pages, form_id)


def run_trip_appendix_pages(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _form(spark, root, params, 5)


def run_general_manifest_pages(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _form(spark, root, params, 1)


def run_station_list_pages(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _form(spark, root, params, 4)


def run_route_list_pages(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _form(spark, root, params, 3)


def run_trip_manifest_pages(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _form(spark, root, params, 2)


def run_register_pages(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _form(spark, root, params, 7)


def run_manifest_paperwork(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).paperwork


def run_period_weight_checks(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).checks


def run_retail_sort_type(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).sort_types


def run_classify_product(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).products


def _dispatch_level(spark, root, params) -> DataFrame:
    return _run(spark, root, params).dispatches


def run_classify_shipment(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    d = _dispatch_level(spark, root, params)
    return d.select(F.col("id").alias("dispatch_id"), op.sort_mode("number").alias("sort"),
                    op.doc_type("number").alias("doc_type"))


def run_self_pickup(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    d = _dispatch_level(spark, root, params)
    return d.select(F.col("id").alias("dispatch_id"),
                    op.pickup("channel_type_id", params.self_pickup_types).alias("pickup"))


def _period_lines(spark, root, params):
    """Every line of the sacks of period dispatches, before any item filter."""
    t = Tables(spark, root)
    r = _run(spark, root, params)
    s = t.sacks.select(F.col("id").alias("sack_id"), "dispatch_id", "contents", F.size("contents").alias("_n"))
    s = s.join(r.dispatch_shares, "dispatch_id", "left")
    s = s.join(r.dispatches.select(F.col("id").alias("dispatch_id")), "dispatch_id", "left_semi")
    return s.select("sack_id", "dispatch_id", "dispatch_share", "_n",
                    F.posexplode("contents").alias("_pos", "_line"))


def run_allocation_shares(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    x = _period_lines(spark, root, params)
    return x.select("sack_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "dispatch_id",
                    "dispatch_share", (F.lit(1.0) / F.col("_n").cast("double")).alias("sack_share"))


def _period_lines_with_issue(spark, root, params):
    x = _period_lines(spark, root, params)
    i = Tables(spark, root).issues.select(F.col("id").alias("issue_id"), "weight_grams", "pack_size")
    x = x.select("sack_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
                 F.col("_line.issue_id").alias("issue_id"), F.col("_line.qty").alias("qty"))
    return x.join(i, "issue_id")


def run_line_weights(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    x = _period_lines_with_issue(spark, root, params)
    w = op.line_weights("qty", "weight_grams")
    return x.select("sack_id", "line_no", "weight_grams", w["line_kg"].alias("line_kg"), w["sleeve"].alias("sleeve"))


def run_pick_breakdown(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    x = _period_lines_with_issue(spark, root, params)
    p = op.pick_breakdown("qty", "pack_size")
    return x.select("sack_id", "line_no", *[p[c].alias(c) for c in
                                            ("pickpk", "pkinpick", "pickex", "exinpick", "pack4comis")])


def unknown_sack_lines(tables: Tables) -> DataFrame:
    """Sack lines whose dispatch or issue is unknown, with the reason; the report drops them."""
    d = tables.dispatches.select(F.col("id").alias("dispatch_id"), F.lit(True).alias("_d"))
    i = tables.issues.select(F.col("id").alias("issue_id"), F.lit(True).alias("_i"))
    lines = sack_lines(tables.sacks.join(d, "dispatch_id", "left"), carry=("_d",)).join(i, "issue_id", "left")
    reason = (F.when(F.col("_d").isNull() & F.col("_i").isNull(), "unknown_dispatch_and_issue")
              .when(F.col("_d").isNull(), "unknown_dispatch")
              .when(F.col("_i").isNull(), "unknown_issue"))
    return (lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("sack_id", "line_no", "dispatch_id", "issue_id", "qty", "reason"))


def run_unknown_sack_lines(spark: SparkSession, root: str) -> DataFrame:
    return unknown_sack_lines(Tables(spark, root))


def run_dispatch_facts(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).facts


def run_workload_summary(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).report()


def run_workload_norms(spark: SparkSession, root: str, reports: str | None = None,
                       params: NormsParams = STANDING) -> DataFrame:
    """The report for a period, written ordered to one file and read back.

    Sack lines whose issue or dispatch is unknown are written to ``unknown_lines``
    under ``reports`` (a new working folder if not given).
    """
    target = work_dir(spark, "workload_norms")
    reports = reports or work_dir(spark, "workload_reports")
    unknown_sack_lines(Tables(spark, root)).write.mode("overwrite").parquet(f"{reports}/unknown_lines")
    write_report(_run(spark, root, params).report(), target)
    return spark.read.parquet(target)


def run_workload_norms_dedupe(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, replace(params, dedupe=True)).report()


def run_paper_by_form(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return paper_by_form(_run(spark, root, params).facts_full)


def run_workload_by_document(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).report(("rettype", "product", "sort", "doc_type", "pickup"))


def run_workload_by_dispatch(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return _run(spark, root, params).report(("rettype", "product", "sort", "doc_type", "pickup", "dispatch_id", "number"))


def run_monthly_workload_norms(spark: SparkSession, root: str, year: int = 2025,
                               params: NormsParams = STANDING) -> DataFrame:
    return monthly_workload_norms(Tables(spark, root), year, params)


def run_workload_trend(spark: SparkSession, root: str, year: int = 2025, params: NormsParams = STANDING) -> DataFrame:
    return workload_trend(Tables(spark, root), year, params)


def run_approx_workload_itemcnt(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return approx_workload_itemcnt(_run(spark, root, params).facts_full)
