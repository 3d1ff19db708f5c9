"""Operators of the dispatch workload norms.

The grain of the report is the sack line: one element of a sack's contents.
Each line is classified by product (from the receipts of its item), by
sorting mode and document type (from the dispatch number), and carries its
share of the dispatch, the sack and the manifest, its weights, its picking
work and the weight checks of its sack.

Figures of a dispatch or a manifest are computed once at that grain and joined
to the dispatches before the sacks are opened, so the large line-level table
is joined only to small tables. Weight checks live inside the sack row, so a
line finds its checks with array functions instead of a join.

``keys`` names the period key column when several periods run together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirage.config import AIR_CHANNEL_TYPE, NormsParams
from tirage.functions.columns import contains_cyrillic_ve, ratio
from tirage.functions.periods import Periods, ts_lit
from tirage.sources.nested import check_lines, receipt_lines

# Product classes of the report.
RETAIL_PRODUCT = "МАП роз"
FLYER_PRODUCT = "МАП под лист"
LARGE_RUN_PRODUCT = "МАП под кр тир"
GENERAL_PRODUCT = "МАП под общ"
# Sorting modes: on the sorting line, or by hand.
LINE_SORT = "линия"
MANUAL_SORT = "ручная"
# Document type of a number without a suffix.
NO_DOC_TYPE = "Нет"
# Prefix of the unload station name made from the wagon number.
WAGON_PREFIX = "ПВ "


def _k(keys, *cols) -> list[str]:
    return [*keys, *cols]


def period_dispatches(dispatches: DataFrame, periods: Periods) -> DataFrame:
    """Dispatches with ``sent_at`` in the closed range of the period."""
    return periods.tag(dispatches, "sent_at", closed=True)


# --- items and their classes ----------------------------------------------

def item_keys(params: NormsParams) -> list[str]:
    """What tells items apart; with ``dedupe`` not the title's name, so an item under two names is one."""
    return ["retail", "item_id"] if params.dedupe else ["retail", "short", "item_id"]


def received_items(receipts: DataFrame, issues: DataFrame, titles: DataFrame, periods: Periods,
                   params: NormsParams, keys=()) -> DataFrame:
    """Quantity, lightest line and last receipt of every item in the look-back window.

    Receipts of the counted invoice types dated in ``[beg - lookback, end)``, grouped to
    the main issue; lines of catalogue titles are left out. ``qty`` is received plus
    corrections, null when either sum is null.
    """
    lookback = periods.shifted(-_days(params.lookback_days))
    r = lookback.tag(receipts.filter(F.col("type_id").isin(list(params.receipt_types))), "invoice_date")
    lines = receipt_lines(r, carry=tuple(keys))
    i = issues.select(F.col("id").alias("issue_id"), "title_id", "main_id")
    t = (titles.filter(~F.col("id").isin(list(params.excluded_titles)))
         .select(F.col("id").alias("title_id"), F.rtrim("short").alias("short")))
    joined = (lines.join(i, "issue_id").join(t, "title_id")
              .withColumn("item_id", F.coalesce("main_id", "issue_id")))
    return joined.groupBy(*_k(keys, *item_keys(params))).agg(
        (F.sum("qty_in") + F.sum("qty_err")).cast("bigint").alias("qty"),
        F.min("weight_grams").alias("weight"),
        F.max("invoice_date").alias("_last"),
    )


def items_of_period(received: DataFrame, periods: Periods, params: NormsParams, keys=()) -> DataFrame:
    """Items received during the period itself, with a positive quantity."""
    short = F.lit(None).cast("string") if params.dedupe else F.col("short")
    kept = received.filter((F.col("_last") >= periods.start_expr()) & (F.col("qty") > 0))
    return kept.select(*keys, "retail", short.alias("short"), "item_id", "qty", "weight")


def active_items(receipts: DataFrame, issues: DataFrame, titles: DataFrame, periods: Periods,
                 params: NormsParams, keys=()) -> DataFrame:
    """Items received in the look-back window and again in the period, with quantity and lightest weight."""
    return items_of_period(received_items(receipts, issues, titles, periods, params, keys), periods, params, keys)


def classify_items(items: DataFrame, params: NormsParams) -> DataFrame:
    """Flag large print runs (``qty >= limit``) and light flyers (``weight <= min_weight``)."""
    return (items
            .withColumn("large_run", F.when(F.col("qty") >= F.lit(params.limit), 1).otherwise(0))
            .withColumn("flyer", F.when(F.col("weight") <= F.lit(params.min_weight), 1).otherwise(0)))


def _days(n: int):
    import datetime as dt
    return dt.timedelta(days=n)


# --- shares ---------------------------------------------------------------

def period_sacks(sacks: DataFrame, dispatches: DataFrame, keys=()) -> DataFrame:
    """Lines per period dispatch (with its manifest), counted over the dispatch's sacks.

    Only one leaf of the sack contents is read to count the lines.
    """
    d = dispatches.select(*keys, F.col("id").alias("dispatch_id"), "manifest_id")
    per_sack = sacks.select("dispatch_id", F.size("contents.issue_id").alias("n_lines"))
    return (per_sack.join(d, "dispatch_id")
            .groupBy(*keys, "dispatch_id", "manifest_id").agg(F.sum("n_lines").alias("n_lines")))


def manifest_shares(per_dispatch: DataFrame, keys=()) -> DataFrame:
    """``1 / lines`` of each manifest, over all sacks of its period dispatches."""
    return (per_dispatch.groupBy(*_k(keys, "manifest_id")).agg(F.sum("n_lines").alias("_n"))
            .filter(F.col("_n") > 0)
            .select(*keys, "manifest_id", ratio(F.lit(1.0), "_n").alias("share")))


def dispatch_shares(per_dispatch: DataFrame, keys=()) -> DataFrame:
    """``1 / lines`` of each dispatch, over all its sacks."""
    return (per_dispatch.filter(F.col("n_lines") > 0)
            .select(*keys, "dispatch_id", ratio(F.lit(1.0), "n_lines").alias("dispatch_share")))


# --- routing -------------------------------------------------------------------

def wagon_station(wagon: Column) -> Column:
    """Station label from the wagon number: prefix plus the number padded (or cut) to 3."""
    return F.concat(F.lit(WAGON_PREFIX), F.lpad(F.rtrim(wagon), 3, "0"))


def shipment_routing(dispatches: DataFrame, points: DataFrame, routes: DataFrame, keys=()) -> DataFrame:
    """Route, trip and unload station of each period dispatch.

    The unload node is the route's air node for the manifest's air channel
    and its rail node otherwise; without a named node the station is made
    from the route's wagon number.
    """
    p = points.select(F.col("id").alias("point_id"), "route_id")
    r = routes.select(F.col("id").alias("route_id"), F.col("name").alias("route_name"), "wagon",
                      "unload_air_id", "unload_station_id")
    u = routes.select(F.col("id").alias("_node"), F.rtrim("name").alias("_node_name"))
    base = (dispatches.select(*keys, F.col("id").alias("dispatch_id"), "manifest_id",
                              F.col("manifest_channel_type_id").alias("channel_type_id"), "trip_id", "point_id")
            .join(p, "point_id").join(r, "route_id")
            .withColumn("_node", F.when(F.col("channel_type_id") == AIR_CHANNEL_TYPE, F.col("unload_air_id"))
                        .otherwise(F.col("unload_station_id"))))
    return (base.join(u, "_node", "left")
            .select(*keys, "dispatch_id", "manifest_id", "channel_type_id", "trip_id", "point_id", "route_id",
                    "route_name",
                    F.coalesce(F.col("_node_name"), wagon_station(F.col("wagon"))).alias("unload_name")))


# --- side inputs -------------------------------------------------------------

def period_weight_checks(sacks: DataFrame, periods: Periods) -> DataFrame:
    """Lines of weight checks made in ``[beg, end)``, not aggregated."""
    return (periods.tag(check_lines(sacks), "checked_at")
            .select(*periods.keys, "sack_id", "check_id", "line_id", "issue_id", "qty"))


def retail_sort_type(dispatches: DataFrame, points: DataFrame, sort_links: DataFrame,
                     as_of, keys=()) -> DataFrame:
    """Sort type valid for a retail dispatch's destination organisation when sent.

    A link is valid while its expiry (``as_of`` when open) is after the
    dispatch date; the earliest expiry wins, then the lowest type. Dispatches
    whose number carries the Cyrillic Ve are not retail-sorted.
    """
    d = (dispatches.filter((F.col("retail") == 1) & F.col("number").isNotNull()
                           & ~contains_cyrillic_ve("number"))
         .select(*keys, F.col("id").alias("dispatch_id"), "point_id", "sent_at"))
    p = points.select(F.col("id").alias("point_id"), "org_id")
    links = sort_links.select(F.col("org_id").alias("_org"), "sort_type_id",
                              F.coalesce(F.col("last_date"), ts_lit(as_of)).alias("_expiry"))
    dp = d.join(p, "point_id", "left")
    cand = dp.join(links, (dp["org_id"] == links["_org"]) & (links["_expiry"] > dp["sent_at"]), "left")
    best = F.min(F.struct(F.col("_expiry"), F.col("sort_type_id").isNull().alias("_nt"), F.col("sort_type_id")))
    return (cand.groupBy(*_k(keys, "dispatch_id")).agg(best.alias("_b"))
            .select(*keys, "dispatch_id", F.col("_b.sort_type_id").alias("sort_type_id")))


# --- line measures -------------------------------------------------------------

def product_class(retail: str, flyer: str, large_run: str) -> Column:
    """Retail; otherwise flyer, large print run or general. Other retail flags get none."""
    return F.expr(f"""CASE WHEN {retail} = 1 THEN '{RETAIL_PRODUCT}'
                           WHEN {retail} = 0 AND {flyer} = 1 THEN '{FLYER_PRODUCT}'
                           WHEN {retail} = 0 AND {large_run} = 1 THEN '{LARGE_RUN_PRODUCT}'
                           WHEN {retail} = 0 THEN '{GENERAL_PRODUCT}' END""")


def sort_mode(number: str) -> Column:
    """Line sorting when the number holds ``/L`` (Latin, any case), else manual."""
    return F.expr(f"CASE WHEN lower({number}) LIKE '%/l%' THEN '{LINE_SORT}' ELSE '{MANUAL_SORT}' END")


def doc_type(number: str) -> Column:
    """Up to 10 characters of the number from its first slash; a marker when there is none."""
    return F.expr(f"""CASE WHEN {number} IS NULL THEN CAST(NULL AS STRING)
                           WHEN instr({number}, '/') = 0 THEN '{NO_DOC_TYPE}'
                           ELSE substring({number}, instr({number}, '/'), 10) END""")


def pickup(channel_type: str, self_types) -> Column:
    """Collected by the recipient when the dispatch's own channel type says so."""
    types = ", ".join(str(int(t)) for t in self_types)
    return F.expr(f"CASE WHEN {channel_type} IN ({types}) THEN 'self' ELSE 'notself' END")


def line_weights(qty: str, weight_grams: str) -> dict[str, Column]:
    """Shipped kilograms and wrapping kilograms of a line from the catalogue weight."""
    return {
        "line_kg": F.expr(f"{qty} * {weight_grams} / 1000.0D"),
        "sleeve": F.expr(f"0.0025D * {qty} * {weight_grams} / 1000.0D"),
    }


def pick_breakdown(qty: str, pack: str) -> dict[str, Column]:
    """Whole packs and loose copies picked; all zero without a pack size."""
    has_pack = f"({pack} IS NOT NULL AND {pack} <> 0)"
    packs = f"CAST(floor(CAST({qty} AS DOUBLE) / CAST({pack} AS DOUBLE)) AS BIGINT)"
    loose = f"CAST({qty} % {pack} AS BIGINT)"
    return {
        "pickpk": F.expr(f"CASE WHEN {has_pack} AND {packs} > 0 THEN 1 ELSE 0 END"),
        "pkinpick": F.expr(f"CASE WHEN {has_pack} THEN {packs} ELSE CAST(0 AS BIGINT) END"),
        "pickex": F.expr(f"CASE WHEN {has_pack} AND {loose} > 0 THEN 1 ELSE 0 END"),
        "exinpick": F.expr(f"CASE WHEN {has_pack} THEN {loose} ELSE CAST(0 AS BIGINT) END"),
        "pack4comis": F.expr(f"CASE WHEN {has_pack} THEN CAST({qty} AS DOUBLE) / CAST({pack} AS DOUBLE) "
                             f"ELSE 0.0D END"),
    }


def lines_with_checks(contents: Column, checks: Column, beg: Column, end: Column) -> Column:
    """The lines of a sack, each with the quantities found for its issue in checks made in ``[beg, end)``.

    Both arrays belong to one sack, so they are matched before the sack is opened and
    the checks go no further.
    """
    in_period = F.filter(checks, lambda c: (c["checked_at"] >= beg) & (c["checked_at"] < end))
    found = F.flatten(F.transform(in_period, lambda c: F.coalesce(c["lines"], F.array())))
    return F.transform(contents, lambda line, i: F.struct(
        (i + 1).cast("int").alias("line_no"), line["issue_id"].alias("issue_id"), line["qty"].alias("qty"),
        F.transform(F.filter(found, lambda x: x["issue_id"] == line["issue_id"]), lambda x: x["qty"]).alias("checked")))


def summed_check(checked: Column) -> Column:
    """Total of the checked quantities; null when there is none."""
    total = F.aggregate(checked, F.lit(0).cast("bigint"), lambda acc, qty: acc + F.coalesce(qty, F.lit(0)))
    return F.when(F.exists(checked, lambda qty: qty.isNotNull()), total).cast("int")
