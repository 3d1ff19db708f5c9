"""The replenishment forecast, end to end, and the jobs built on it.

``build_forecast`` composes the operators of :mod:`tirage.operators.forecast`
into one lazy plan over all regions (and, for comparisons, several periods).
The ``run_*`` functions take a Spark session and the folder of the input
tables and return the DataFrame of one job; they are what a scheduler calls.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.config import ForecastParams
from tirage.functions.periods import Periods, forecast_periods
from tirage.operators import forecast as op
from tirage.operators.approx import approx_distinct
from tirage.session import materialize, work_dir
from tirage.sinks.writers import write_report
from tirage.sources import Tables

FORECAST_COLUMNS = ("region_id", "rn", "rn0", "zone", "outlet_name", "title_name", "price", "received",
                    "sold", "n_issues", "n_scheduled", "score", "r1", "qty", "outlet_id", "title_id",
                    "max_titles")
CELL = list(op.CELL)


class ForecastPlan:
    """The forecast for every region (or only ``regions``), one lazy step at a time.

    Each attribute is one intermediate of the plan, built on first use. The
    cell history, the per-title and the per-outlet figures feed several branches and are
    computed once into the shared checkpoint folder (``materialize``); every
    other step stays lazy, so reading one attribute runs only what it needs.
    """

    def __init__(self, tables: Tables, params: ForecastParams = ForecastParams(),
                 periods: Periods | None = None, regions=None, materialize: bool = True):
        self.tables = tables
        self.params = params
        self.periods = periods or forecast_periods(params.as_of, (params.shift,), params.legacy_year)
        self.keys = self.periods.keys
        self.regions = regions
        self._materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._materialize else df

    @cached_property
    def raw(self) -> DataFrame:
        raw = self.tables.outlet_sales
        if self.regions is not None:
            raw = raw.filter(F.col("region_id").isin(list(self.regions)))
        return raw

    @cached_property
    def sales(self) -> DataFrame:
        """Sales rows with every key present; the rest is quarantined."""
        return op.clean_sales(self.raw)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Counts of quarantined rows per null key."""
        return op.quarantine_counts(self.raw)

    @cached_property
    def unknown(self) -> DataFrame:
        """Sales rows whose outlet or title the catalogues do not know."""
        return op.unknown_references(self.sales, self.tables.post_offices, self.tables.publications)

    @cached_property
    def period(self) -> DataFrame:
        return op.period_sales(self.raw, self.periods)

    @cached_property
    def issues(self) -> DataFrame:
        return op.issue_sales(self.period, self.keys)

    @cached_property
    def uplifted(self) -> DataFrame:
        return op.sellout_uplift(self.issues, self.params.sellout_factor)

    @cached_property
    def history(self) -> DataFrame:
        return self._keep(op.cell_history(self.raw, self.periods, self.params.sellout_factor))

    @cached_property
    def flagged_history(self) -> DataFrame:
        return op.flag_locked(self.history, self.tables.post_offices)

    @cached_property
    def scheduled(self) -> DataFrame:
        return op.scheduled_counts(self.tables.contract_deliveries, self.tables.issues, self.periods)

    @cached_property
    def prices(self) -> DataFrame:
        return op.title_price(self.sales)

    @cached_property
    def titles(self) -> DataFrame:
        return self._keep(op.title_figures(self.flagged_history, self.scheduled, self.prices, self.keys))

    @cached_property
    def title_stats(self) -> DataFrame:
        return op.region_title_stats(self.history, self.keys)

    @cached_property
    def outlet_figs(self) -> DataFrame:
        return op.outlet_figures(self.flagged_history, self.titles, self.keys)

    @cached_property
    def outlets(self) -> DataFrame:
        return op.region_outlets(self.history, self.keys)

    @cached_property
    def outlet_count(self) -> DataFrame:
        return op.region_outlet_count(self.outlets, self.keys)

    @cached_property
    def grid(self) -> DataFrame:
        return op.assortment_grid(self.period, self.keys, self.params.grid_cells_per_task)

    @cached_property
    def open_grid(self) -> DataFrame:
        """The grid without locked outlets."""
        return op.assortment_grid(self.period, self.keys, self.params.grid_cells_per_task, self.tables.post_offices)

    @cached_property
    def title_rows(self) -> DataFrame:
        return op.title_side(self.titles, self.tables.publications)

    @cached_property
    def _outlet_base(self) -> DataFrame:
        region_tot = op.region_totals(self.outlet_figs, self.titles, self.keys)
        return self._keep(op.outlet_side(self.outlet_figs, region_tot, self.tables.post_offices, self.keys))

    @cached_property
    def name_offsets(self) -> DataFrame:
        """Report lines before each outlet name of a region, and the lines of the name."""
        return op.name_offsets(self._outlet_base, self.title_rows, self.keys)

    @cached_property
    def outlet_rows(self) -> DataFrame:
        """Unlocked outlets with all their columns and their place in the grid."""
        named = op.with_name_offsets(self._outlet_base, self.name_offsets, self.keys)
        return self._keep(op.place_outlets(named, self.title_rows, self.keys, self.params.grid_cells_per_task))

    @cached_property
    def cells(self) -> DataFrame:
        """Unlocked outlets by titles, each cell with its outlet's and title's columns and its history."""
        tasks, crowded = op.grid_tasks(self.outlet_rows, self.keys, self.params.grid_cells_per_task)
        placed = self.outlet_rows if crowded else self.outlet_rows.drop("_crowded")
        return op.forecast_cells(placed, self.title_rows, self.history, tasks, self.keys)

    @cached_property
    def worksheet(self) -> DataFrame:
        p = self.params
        return op.worksheet(self.cells, p.weights, p.sell_through, p.one_copy_low, p.fallback_low)

    @cached_property
    def report(self) -> DataFrame:
        return op.forecast_report(self.worksheet, self.keys)

    @cached_property
    def ranked(self) -> DataFrame:
        return op.rank_assortment(self.report, self.keys)

    @property
    def forecast(self) -> DataFrame:
        """The published shape: ranked lines, all regions, uncapped."""
        return self.ranked.select(*self.keys, *FORECAST_COLUMNS)


def build_forecast(tables: Tables, params: ForecastParams = ForecastParams(),
                   periods: Periods | None = None, regions=None) -> ForecastPlan:
    """The forecast plan for every region (or only ``regions``)."""
    return ForecastPlan(tables, params, periods, regions)


def replenishment_forecast(tables: Tables, params: ForecastParams = ForecastParams(), regions=None) -> DataFrame:
    """Ranked order quantities for every outlet and title of every region."""
    return build_forecast(tables, params, regions=regions).forecast


def default_region(tables: Tables, params: ForecastParams = ForecastParams()):
    """The smallest region with final sales in the period (one scalar read)."""
    periods = forecast_periods(params.as_of, (params.shift,), params.legacy_year)
    row = op.period_sales(tables.outlet_sales, periods).agg(F.min("region_id").alias("r")).first()
    return row["r"] if row else None


def region_forecast(tables: Tables, region_id=None, params: ForecastParams = ForecastParams()) -> DataFrame:
    """The forecast of one region; the sales scan is cut to that region."""
    if region_id is None:
        region_id = default_region(tables, params)
    # Without any final sales there is no region, and the empty region list gives no rows.
    return replenishment_forecast(tables, params, regions=[] if region_id is None else [region_id])


def rolling_forecast(tables: Tables, params: ForecastParams = ForecastParams(), shifts=range(6)) -> DataFrame:
    """Forecasts of the current and earlier periods side by side, in one pass.

    Each sales row is tagged with every shift whose period contains it and the
    shift is carried as a key, so all periods share one scan and one plan.
    """
    periods = forecast_periods(params.as_of, tuple(shifts), params.legacy_year, key_col="shift")
    return build_forecast(tables, params, periods=periods).forecast


def assortment_changes(tables: Tables, params: ForecastParams = ForecastParams()) -> DataFrame:
    """Titles entering or leaving each outlet's capped assortment since the previous period.

    Both periods come from one pass (the shift is a key). A line is in an
    outlet's capped assortment when its ``rn0`` is within ``max_titles`` (all
    lines when the cap is null); ``entered`` lines are capped now and were not
    a month earlier, ``left`` lines the other way round.
    """
    now_shift, before_shift = params.shift, params.shift + 1
    periods = forecast_periods(params.as_of, (now_shift, before_shift), params.legacy_year, key_col="shift")
    capped = op.cap_assortment(build_forecast(tables, params, periods=periods).forecast)
    k = ["region_id", "outlet_id", "title_id"]
    now = capped.filter(F.col("shift") == now_shift).select(*k, F.col("rn0").alias("rank_now"))
    before = capped.filter(F.col("shift") == before_shift).select(*k, F.col("rn0").alias("rank_before"))
    both = now.join(before, k, "full")
    change = F.when(F.col("rank_before").isNull(), F.lit("entered")).otherwise(F.lit("left"))
    return (both.filter(F.col("rank_now").isNull() | F.col("rank_before").isNull())
            .select(*k, change.alias("change"), "rank_before", "rank_now"))


def forecast_order_totals(forecast: DataFrame) -> DataFrame:
    """Copies to order from the publisher per region and title."""
    return forecast.groupBy("region_id", "title_id").agg(
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.count(F.when(F.col("qty") > 0, 1)).alias("n_outlets"),
        F.count(F.when(F.col("zone") == 2, 1)).alias("n_zone2"),
    )


def sellout_rate(uplifted: DataFrame) -> DataFrame:
    """Share of issue deliveries per region and title that sold out."""
    return (uplifted.groupBy("region_id", "title_id")
            .agg(F.count(F.lit(1)).alias("n_deliveries"), F.sum("sellout").cast("bigint").alias("n_sellouts"))
            .withColumn("rate", F.col("n_sellouts").cast("double") / F.col("n_deliveries").cast("double")))


def approx_title_reach(period: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct outlets per region and title, exact for small counts."""
    return approx_distinct(period, ["region_id", "title_id"], "outlet_id", "approx_outlets", lg_k)


# --- jobs: (spark, folder of input tables) -> DataFrame -------------------------

STANDING = ForecastParams()


def _run(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> ForecastPlan:
    return build_forecast(Tables(spark, root), params)


def run_period_sales(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _run(spark, root, params).period


def run_assortment_grid(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _run(spark, root, params).grid


def run_drop_locked_outlets(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _run(spark, root, params).open_grid.select(*CELL)


def run_title_price(spark: SparkSession, root: str) -> DataFrame:
    return op.title_price(Tables(spark, root).outlet_sales)


def run_issue_sales(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _run(spark, root, params).issues


def run_sellout_uplift(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _run(spark, root, params).uplifted


def run_outlet_title_stats(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _worksheet(spark, root, params, "received", "sold", "sold_sum", "n_issues")


def run_region_title_stats(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    r = ForecastPlan(Tables(spark, root), params, materialize=False)
    return r.title_stats


def run_region_outlet_count(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return ForecastPlan(Tables(spark, root), params, materialize=False).outlet_count


def run_scheduled_issues(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    t = Tables(spark, root)
    periods = forecast_periods(params.as_of, (params.shift,), params.legacy_year)
    return op.scheduled_issues(t.contract_deliveries, t.issues, periods)


def _worksheet(spark, root, params, *cols) -> DataFrame:
    return _run(spark, root, params).worksheet.select(*CELL, *cols)


def run_outlet_sales_rate(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _worksheet(spark, root, params, "outlet_rate")


def run_peer_benchmarks(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _worksheet(spark, root, params, "avg_issues", "region_rate")


def run_effective_demand(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _worksheet(spark, root, params, "n_scheduled", "price", "outlet_units", "outlet_revenue",
                      "region_units", "region_revenue")


def run_demand_totals(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _worksheet(spark, root, params, "outlet_total_units", "outlet_total_revenue",
                      "region_total_units", "region_total_revenue")


def run_priority_score(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _worksheet(spark, root, params, "score_outlet", "score_region")


def run_cold_start_fallback(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _worksheet(spark, root, params, "zone", "rate", "score")


def run_raw_order_quantity(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _worksheet(spark, root, params, "zone", "r1")


def run_round_order_quantity(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _worksheet(spark, root, params, "zone", "r1", "qty")


def run_forecast_report(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _run(spark, root, params).report.select(*op.REPORT_COLUMNS)


def run_rank_assortment(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return _run(spark, root, params).ranked


def run_cap_assortment(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return op.cap_assortment(_run(spark, root, params).ranked)


def run_replenishment_forecast(spark: SparkSession, root: str, reports: str | None = None,
                               params: ForecastParams = STANDING) -> DataFrame:
    """The forecast; what it sets aside is written under ``reports`` (a new working folder if not given).

    ``quarantine`` counts the sales rows with null keys per reason, and ``unknown``
    has those whose outlet or title the catalogues do not know.
    """
    plan = _run(spark, root, params)
    reports = reports or work_dir(spark, "forecast_reports")
    write_report(plan.quarantine, f"{reports}/quarantine")
    plan.unknown.write.mode("overwrite").parquet(f"{reports}/unknown")
    return plan.forecast


def run_forecast_quarantine(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    """Sales rows the forecast sets aside, counted per null key column."""
    return _run(spark, root, params).quarantine


def run_forecast_unknown_references(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    """Sales rows whose outlet or title the catalogues do not know, with the reason."""
    return _run(spark, root, params).unknown


def run_region_forecast(spark: SparkSession, root: str, region_id: int | None = None,
                        params: ForecastParams = STANDING) -> DataFrame:
    return region_forecast(Tables(spark, root), region_id, params)


def run_rolling_forecast(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return rolling_forecast(Tables(spark, root), params)


def run_assortment_changes(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return assortment_changes(Tables(spark, root), params)


def run_forecast_order_totals(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return forecast_order_totals(_run(spark, root, params).forecast)


def run_sellout_rate(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return sellout_rate(ForecastPlan(Tables(spark, root), params, materialize=False).uplifted)


def run_approx_title_reach(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return approx_title_reach(_run(spark, root, params).period)
