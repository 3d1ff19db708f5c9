"""What follows from a forecast: sharing out scarce copies, the work ahead, and how right it was."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.config import RECEIPT_TYPES, ForecastParams
from tirage.functions.periods import Periods, add_months, as_datetime, forecast_periods, single
from tirage.operators import forecast as op
from tirage.operators.norms import pick_breakdown
from tirage.operators.running import total_before
from tirage.plans.forecast import STANDING, build_forecast
from tirage.sources import Tables
from tirage.sources.nested import receipt_lines

MONTHS_AHEAD = 3
BACKTEST = replace(STANDING, shift=MONTHS_AHEAD)


def months_ahead(params: ForecastParams) -> Periods:
    """The three months from the day of the forecast."""
    return single(as_datetime(params.as_of), as_datetime(add_months(as_datetime(params.as_of).date(), MONTHS_AHEAD)))


def ordered_copies(tables: Tables, params: ForecastParams) -> DataFrame:
    """The forecast lines that order at least one copy."""
    return build_forecast(tables, params).report.where("qty > 0").select(
        "region_id", "outlet_id", "title_id", F.col("qty").cast("bigint").alias("qty"), "score")


def arrived_copies(tables: Tables, period: Periods) -> DataFrame:
    """Copies of each issue in retail receipts of the period; corrections count."""
    receipts = tables.receipts.where((F.col("retail") == 1) & F.col("type_id").isin(list(RECEIPT_TYPES)))
    copies = F.coalesce(F.sum("qty_in"), F.lit(0)) + F.coalesce(F.sum("qty_err"), F.lit(0))
    return (receipt_lines(period.tag(receipts, "invoice_date")).groupBy("issue_id")
            .agg(copies.cast("bigint").alias("available")))


def shortage_allocation(tables: Tables, params: ForecastParams = STANDING) -> DataFrame:
    """Copies of every arrived issue for each outlet that orders its title, the highest priority first.

    Outlets of all regions are served by falling score until nothing is left, so at most
    one of them gets a part of what it wants. All issues of a title are wanted by the same
    outlets in the same order. So what is wanted before an outlet's turn is summed up
    once for the title, and an issue only compares it with its own copies.
    """
    turns = total_before(ordered_copies(tables, params).withColumn("score", F.round("score", 9)), ["title_id"],
                         [F.col("score").desc_nulls_last(), F.col("region_id"), F.col("outlet_id")], "qty", "before")
    arrived = arrived_copies(tables, months_ahead(params)).join(
        tables.issues.select(F.col("id").alias("issue_id"), "title_id"), "issue_id")
    left = F.greatest(F.col("available") - F.col("before"), F.lit(0))
    return turns.join(arrived, "title_id").select(
        "issue_id", "region_id", "outlet_id", "available", F.col("qty").alias("wanted"),
        F.least("qty", left).alias("allocated"))


def order_workload_plan(tables: Tables, params: ForecastParams = STANDING) -> DataFrame:
    """Copies, packs, loose copies and weight of every delivery due in the next three months, by region.

    Outlets that order equally many copies of a title cause equal work. They are counted
    before the deliveries are joined, so there is never a row for each outlet and delivery.
    """
    outlets = ordered_copies(tables, params).groupBy("region_id", "title_id", "qty").agg(F.count("*").alias("n"))
    due = months_ahead(params).tag(tables.contract_deliveries.where("retail = 1"), "supply_date").select(
        "issue_id", "supply_date").distinct()
    due = due.join(tables.issues.select(F.col("id").alias("issue_id"), "title_id", "pack_size", "weight_grams"), "issue_id")
    picks = pick_breakdown("qty", "pack_size")

    def total(measure: Column, name: str) -> Column:
        return F.sum(measure * F.col("n")).cast("bigint").alias(name)

    plan = outlets.join(due, "title_id").groupBy(
        "region_id", "issue_id", "supply_date", "title_id", "weight_grams").agg(
        F.sum("n").alias("n_outlets"), total(F.col("qty"), "copies"), total(picks["pickpk"], "pack_picks"),
        total(picks["pkinpick"], "packs"), total(picks["pickex"], "loose_picks"),
        total(picks["exinpick"], "loose_copies"))
    return plan.withColumn("weight_kg", F.col("copies") * F.col("weight_grams") / 1000).drop("weight_grams")


def forecast_backtest(tables: Tables, params: ForecastParams = BACKTEST) -> DataFrame:
    """Copies that a past forecast ordered against the corrected sales of the three months after its period.

    With a ``shift`` below three, the outcome is that of months after the standing period. One
    row per region and title. Surplus and shortage are added up over the outlets, since one
    outlet's surplus does not help another.
    """
    cell = list(op.CELL)
    after = replace(params, shift=params.shift - MONTHS_AHEAD)
    periods = forecast_periods(after.as_of, (after.shift,), after.legacy_year)
    scheduled = op.scheduled_counts(tables.contract_deliveries, tables.issues, periods)
    ordered = build_forecast(tables, params).report.select(*cell, "qty").join(scheduled, "title_id", "left").select(
        *cell, F.coalesce(F.col("qty") * F.col("n_scheduled"), F.lit(0)).cast("bigint").alias("ordered"))
    outcome = op.cell_history(tables.outlet_sales, periods, params.sellout_factor).select(
        *cell, F.coalesce("sold_sum", F.lit(0)).cast("decimal(28,6)").alias("sold"))

    planned = F.col("ordered").isNotNull()
    difference = F.col("ordered") - F.coalesce("sold", F.lit(0))

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,6)").alias(name)

    return ordered.join(outcome, cell, "full").groupBy("region_id", "title_id").agg(
        F.count("ordered").alias("n_outlets"), F.coalesce(F.sum("ordered"), F.lit(0)).alias("ordered"),
        total(F.when(planned, F.col("sold")), "sold"), total(F.greatest(difference, F.lit(0)), "surplus"),
        total(F.greatest(-difference, F.lit(0)), "shortage"), total(F.when(~planned, F.col("sold")), "sold_outside"))


# --- jobs: (spark, folder of input tables) -> DataFrame -------------------------

def run_shortage_allocation(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return shortage_allocation(Tables(spark, root), params)


def run_order_workload_plan(spark: SparkSession, root: str, params: ForecastParams = STANDING) -> DataFrame:
    return order_workload_plan(Tables(spark, root), params)


def run_forecast_backtest(spark: SparkSession, root: str, params: ForecastParams = BACKTEST) -> DataFrame:
    return forecast_backtest(Tables(spark, root), params)
