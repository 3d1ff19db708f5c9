"""Where copies are and how they move: stock, supply dates, storage, transport and checked sacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tirage.config import RECEIPT_TYPES, NormsParams
from tirage.functions.periods import ts_lit
from tirage.operators import norms as op
from tirage.plans.norms import STANDING, norms_periods
from tirage.sources import Tables
from tirage.sources.nested import receipt_lines, sack_lines

LEDGER = ("received", "dispatched", "at_outlets", "sold")


def goods_received(receipts: DataFrame) -> DataFrame:
    """Receipts of the invoice types that bring goods."""
    return receipts.where(F.col("type_id").isin(list(RECEIPT_TYPES)))


def issue_stock_balance(tables: Tables) -> DataFrame:
    """Copies received, dispatched, at outlets and sold, by retail flag and main issue.

    The sources are written under each other as entries of one ledger, each with its own
    measure, and summed up together. Entries without a retail flag are a group of their own.
    """
    def entries(rows: DataFrame, **measures: Column) -> DataFrame:
        return rows.where("issue_id IS NOT NULL").select(
            F.col("retail").cast("int").alias("retail"), "issue_id",
            *(measures.get(m, F.lit(None)).cast("decimal(18,2)").alias(m) for m in LEDGER))

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    retail_of = tables.dispatches.select(F.col("id").alias("dispatch_id"), "retail")
    sacks = sack_lines(tables.sacks.join(retail_of, "dispatch_id", "left"), carry=("retail",))
    sales = tables.outlet_sales.where("ready = 1").withColumn("retail", F.lit(1))
    ledger = (entries(receipt_lines(goods_received(tables.receipts)), received=known("qty_in") + known("qty_err"))
              .union(entries(sacks, dispatched=F.col("qty")))
              .union(entries(sales, at_outlets=F.col("received"), sold=-F.col("sold"))))
    main = tables.issues.where("main_id IS NOT NULL").select(F.col("id").alias("issue_id"), "main_id")
    sums = ledger.join(main, "issue_id", "left").groupBy(
        "retail", F.coalesce("main_id", "issue_id").alias("item_id")).agg(
        *(F.coalesce(F.sum(m), F.lit(0)).cast("decimal(38,2)").alias(m) for m in LEDGER))
    received, dispatched = F.col("received").cast("bigint"), F.col("dispatched").cast("bigint")
    return sums.select("retail", "item_id", received.alias("received"), dispatched.alias("dispatched"),
                       (received - dispatched).alias("balance"), "at_outlets", "sold")


def supply_punctuality(tables: Tables, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Per supply contract, its scheduled issues, those that never came or came late, and the mean delay in days.

    Only what was due or received before ``as_of`` counts. An issue is due on its first
    supply date in the contract and arrives with the first receipt that lists it.
    """
    until = ts_lit(as_of)
    due = (tables.contract_deliveries.where(F.col("issue_id").isNotNull() & (F.col("supply_date") < until))
           .groupBy("contract_id", "issue_id").agg(F.to_date(F.min("supply_date")).alias("due")))
    arrived = (receipt_lines(goods_received(tables.receipts).where(F.col("invoice_date") < until))
               .groupBy("issue_id").agg(F.to_date(F.min("invoice_date")).alias("arrived")))
    delay = F.date_diff("arrived", "due")
    return due.join(arrived, "issue_id", "left").groupBy("contract_id").agg(
        F.count("*").alias("n_issues"), F.count_if(F.col("arrived").isNull()).alias("n_missing"),
        F.count_if(delay > 0).alias("n_late"), F.avg(delay).alias("mean_delay"))


def weight_check_discrepancies(tables: Tables) -> DataFrame:
    """Issues of which a weight check found more or fewer copies than the sack should hold.

    A sack and its checks are one row, so both are summed up and compared inside it; only
    the differences leave it. Checks with the same id are one check. Issues that a check
    does not list are not compared, since it may cover a part of the sack.
    """
    def copies(lines: Column, issue: Column) -> Column:
        return F.aggregate(F.filter(lines, lambda x: x["issue_id"] == issue), F.lit(0).cast("bigint"),
                           lambda total, x: total + F.coalesce(x["qty"], F.lit(0)))

    def lines_of(check_id: Column) -> Column:
        same = F.filter("checks", lambda c: c["check_id"].eqNullSafe(check_id))
        return F.flatten(F.transform(same, lambda c: F.coalesce(c["lines"], F.array())))

    def compared(check: Column) -> Column:
        issues = F.array_compact(F.array_distinct(F.transform(check["lines"], lambda x: x["issue_id"])))
        return F.transform(issues, lambda issue: F.struct(
            check["check_id"].alias("check_id"), issue.alias("issue_id"),
            copies(check["lines"], issue).alias("checked_qty"), copies(F.col("contents"), issue).alias("packed_qty")))

    checks = F.transform(F.array_distinct(F.transform("checks", lambda c: c["check_id"])), lambda check_id: F.struct(
        check_id.alias("check_id"), lines_of(check_id).alias("lines")))
    opened = tables.sacks.where("checks IS NOT NULL").select(
        F.col("id").alias("sack_id"), "contents", "checks", checks.alias("grouped"))
    found = opened.select("sack_id", F.inline(F.filter(
        F.flatten(F.transform("grouped", compared)), lambda x: x["checked_qty"] != x["packed_qty"])))
    weights = tables.issues.select(F.col("id").alias("issue_id"), "weight_grams")
    difference = F.col("checked_qty") - F.col("packed_qty")
    return found.join(weights, "issue_id", "left").select(
        "sack_id", "check_id", "issue_id", "checked_qty", "packed_qty", difference.alias("difference"),
        (difference * F.col("weight_grams") / 1000).alias("difference_kg"))


def trip_loads(tables: Tables, params: NormsParams = STANDING) -> DataFrame:
    """Dispatches, sacks, copies and weight that each trip carries per day and unload station.

    ``unweighed`` copies are of issues without a known weight. Every dispatch of the period
    counts, also one without sacks or without a known route.
    """
    periods = norms_periods(params)
    dispatches = op.period_dispatches(tables.dispatches, periods)
    unload = op.shipment_routing(dispatches, tables.send_points, tables.routes).select("dispatch_id", "unload_name")
    weights = tables.issues.where("weight_grams <> 0").select(F.col("id").alias("issue_id"), "weight_grams")
    copies = sack_lines(tables.sacks).join(weights, "issue_id", "left").groupBy("dispatch_id").agg(
        F.sum("qty").alias("copies"), F.sum(F.col("qty") * F.col("weight_grams") / 1000).alias("copies_kg"),
        F.sum(F.when(F.col("weight_grams").isNull(), F.col("qty"))).alias("unweighed"))
    sacks = tables.sacks.groupBy("dispatch_id").agg(F.count("*").alias("n_sacks"))
    carried = dispatches.select(F.col("id").alias("dispatch_id"), F.to_date("sent_at").alias("day"), "trip_id")
    for part in (unload, sacks, copies):
        carried = carried.join(part, "dispatch_id", "left")

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    loads = carried.groupBy("day", "trip_id", "unload_name").agg(
        F.count("*").alias("n_dispatches"), total("n_sacks", "bigint"), total("copies", "bigint"),
        total("copies_kg", "double"), total("unweighed", "bigint"))
    return loads.withColumn("wrapping_kg", 0.0175 * F.col("n_sacks") + 0.0025 * F.col("copies_kg"))


def storage_time(tables: Tables) -> DataFrame:
    """Days that the copies of each item wait between receipt and dispatch, first come, first gone.

    Copies are summed up by day, so an item has a row for each day at most. Its running
    totals of copies in and out cut the sequence of copies into stretches that came on
    one day and left on one day.
    """
    main = tables.issues.where("main_id IS NOT NULL").select(F.col("id").alias("issue_id"), "main_id")
    item = Window.partitionBy("retail", "item_id")

    def running(lines: DataFrame, copies: Column, date: str, name: str) -> DataFrame:
        days = (lines.withColumn("copies", copies).where(f"issue_id IS NOT NULL AND {date} IS NOT NULL AND copies >= 1")
                .join(main, "issue_id", "left")
                .groupBy("retail", F.coalesce("main_id", "issue_id").alias("item_id"), F.to_date(date).alias(name))
                .agg(F.sum("copies").alias("copies")))
        return days.select("retail", "item_id", name, F.sum("copies").over(item.orderBy(name)).alias("until"))

    sent = tables.dispatches.select(F.col("id").alias("dispatch_id"), "retail", "sent_at")
    came = running(receipt_lines(goods_received(tables.receipts)),
                   F.coalesce("qty_in", F.lit(0)) + F.coalesce("qty_err", F.lit(0)), "invoice_date", "came")
    left = running(sack_lines(tables.sacks.join(sent, "dispatch_id"), carry=("retail", "sent_at")), F.col("qty"),
                   "sent_at", "left")
    cuts = came.unionByName(left, allowMissingColumns=True).groupBy("retail", "item_id", "until").agg(
        F.max("came").alias("came"), F.max("left").alias("left"))
    # A stretch belongs to the first day whose total reaches its end.
    onwards = item.orderBy("until").rowsBetween(0, Window.unboundedFollowing)
    stretches = cuts.select(
        "retail", "item_id", (F.col("until") - F.coalesce(F.lag("until").over(item.orderBy("until")), F.lit(0))).alias("n"),
        F.date_diff(F.first("left", True).over(onwards), F.first("came", True).over(onwards)).alias("days"))
    return stretches.where("days IS NOT NULL").groupBy("retail", "item_id").agg(
        F.sum("n").alias("n_copies"), (F.sum(F.col("n") * F.col("days")) / F.sum("n")).alias("mean_days"),
        F.max("days").alias("max_days"), F.coalesce(F.sum(F.when(F.col("days") < 0, F.col("n"))), F.lit(0)).alias("n_early"))


# --- jobs: (spark, folder of input tables) -> DataFrame -------------------------

def run_issue_stock_balance(spark: SparkSession, root: str) -> DataFrame:
    return issue_stock_balance(Tables(spark, root))


def run_supply_punctuality(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    return supply_punctuality(Tables(spark, root), as_of)


def run_weight_check_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    return weight_check_discrepancies(Tables(spark, root))


def run_trip_loads(spark: SparkSession, root: str, params: NormsParams = STANDING) -> DataFrame:
    return trip_loads(Tables(spark, root), params)


def run_storage_time(spark: SparkSession, root: str) -> DataFrame:
    return storage_time(Tables(spark, root))
