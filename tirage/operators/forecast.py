"""Operators of the replenishment forecast.

A *cell* is one (region, outlet, title). Every operator keys its work by the
region, plus the period key when several periods run together (``keys``), so
all regions and periods are computed in one job and never affect one another.

The sales rows are reduced once to the *history* of each cell that traded
(one shuffle, by cell). Everything the model needs per title, per outlet and
per region is then aggregated from that history, not from the full grid of
outlets by titles: cells that never traded have no rate, and regional figures
are the same for every cell of a title. The grid itself is produced only at
the end, from those small tables, and turned into report lines in the tasks that
make it: its cells are never shuffled, and no window ever spans a whole region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirage.functions.columns import ratio, round_money
from tirage.functions.periods import Periods
from tirage.session import materialize

REGION = "region_id"
SALES_KEYS = ("region_id", "outlet_id", "title_id", "issue_id", "supply_date")
CELL = ("region_id", "outlet_id", "title_id")
HISTORY = ("received_sum", "sold_sum", "n_issues")
DEC6 = "decimal(38,6)"


def _k(keys, *cols) -> list[str]:
    return [*keys, *cols]


# --- input hygiene -----------------------------------------------------------

def clean_sales(sales: DataFrame) -> DataFrame:
    """Sales rows with every key present; the others cannot be placed in a cell."""
    cond = None
    for c in SALES_KEYS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return sales.filter(cond)


def quarantine_counts(sales: DataFrame) -> DataFrame:
    """Rows set aside because a key is null, one row per key column (``reason``)."""
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in SALES_KEYS]
    wide = sales.agg(*aggs)
    pairs = ", ".join(f"'null_{c}', `{c}`" for c in SALES_KEYS)
    return wide.select(F.expr(f"stack({len(SALES_KEYS)}, {pairs}) as (reason, n_rows)"))


def unknown_references(sales: DataFrame, outlets: DataFrame, titles: DataFrame) -> DataFrame:
    """Sales rows whose outlet or title is missing from the catalogues, with a reason."""
    o = outlets.select(F.col("id").alias("outlet_id"), F.lit(True).alias("_o"))
    t = titles.select(F.col("id").alias("title_id"), F.lit(True).alias("_t"))
    flagged = sales.join(o, "outlet_id", "left").join(t, "title_id", "left")
    reason = (F.when(F.col("_o").isNull() & F.col("_t").isNull(), "unknown_outlet_and_title")
              .when(F.col("_o").isNull(), "unknown_outlet")
              .when(F.col("_t").isNull(), "unknown_title"))
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*sales.columns, "reason"))


# --- inputs of the model --------------------------------------------

def period_sales(sales: DataFrame, periods: Periods) -> DataFrame:
    """Final bookings (``ready = 1``) of clean sales rows with supply_date in the period."""
    return periods.tag(clean_sales(sales).filter(F.col("ready") == 1), "supply_date")


def assortment_grid(period: DataFrame, keys=(), cells_per_task: int = 2_000_000,
                    catalogue: DataFrame | None = None) -> DataFrame:
    """Every outlet active in a region's period paired with every title active there.

    With the outlets' ``catalogue``, those locked for ordering are left out.
    """
    rk = _k(keys, REGION)
    outlets = period.select(*rk, "outlet_id").distinct()
    if catalogue is not None:
        outlets = drop_locked(outlets, catalogue)
    titles = period.select(*rk, "title_id").distinct()
    return pair_outlets_titles(outlets, titles, keys, cells_per_task)


def title_price(sales: DataFrame) -> DataFrame:
    """Highest booked retail price per (region, title) over all history."""
    return (sales.filter(F.col(REGION).isNotNull() & F.col("title_id").isNotNull())
            .groupBy(REGION, "title_id").agg(F.max("retail_price").alias("price")))


def issue_sales(period: DataFrame, keys=()) -> DataFrame:
    """Copies received and sold (made positive) per cell, issue and supply date."""
    k = _k(keys, *SALES_KEYS)
    return period.groupBy(*k).agg(
        F.sum("received").cast(DEC6).alias("received"),
        (-F.sum("sold")).cast(DEC6).alias("sold"),
    )


def sellout_uplift(issues: DataFrame, factor: str = "1.2") -> DataFrame:
    """Raise sales of sold-out issues (``received <= sold``) by ``factor``; flag them."""
    out = F.col("received") <= F.col("sold")
    return (issues
            .withColumn("sellout", F.when(out, 1).otherwise(0))
            .withColumn("sold", F.when(out, (F.col("sold") * F.lit(factor).cast("decimal(3,2)")).cast(DEC6))
                        .otherwise(F.col("sold"))))


def cell_history(sales: DataFrame, periods: Periods, factor: str = "1.2") -> DataFrame:
    """Per cell with sales: received, uplifted sold (both unrounded) and distinct issues.

    Sales rows are hash-partitioned by cell once, before a row is repeated for each
    period that it lies in; the issue rows, the sell-out uplift, the sums per issue and
    the figures per cell are then all computed inside those partitions, with no
    further shuffle.
    """
    k = _k(periods.keys, *CELL)
    up = sellout_uplift(issue_sales(period_sales(sales.repartition(*CELL), periods), periods.keys), factor)
    per_issue = up.groupBy(*k, "issue_id").agg(F.sum("received").alias("_r"), F.sum("sold").alias("_s"))
    return per_issue.groupBy(*k).agg(
        F.sum("_r").alias("received_sum"), F.sum("_s").alias("sold_sum"),
        F.count(F.lit(1)).alias("n_issues"))


def history_rate(history: DataFrame) -> Column:
    """Average corrected sales per issue of a cell with history."""
    return F.coalesce(F.col("sold_sum").cast("double"), F.lit(0.0)) / F.col("n_issues").cast("double")


def region_title_stats(history: DataFrame, keys=()) -> DataFrame:
    """Per (region, title): total received and sold, and outlets that traded it (locked included)."""
    return history.groupBy(*_k(keys, REGION, "title_id")).agg(
        F.coalesce(round_money(F.sum("received_sum")), F.lit(0).cast("decimal(18,2)")).alias("region_received"),
        F.coalesce(round_money(F.sum("sold_sum")), F.lit(0).cast("decimal(18,2)")).alias("region_sold"),
        F.count(F.lit(1)).alias("n_title_outlets"),
    )


def region_outlets(history: DataFrame, keys=()) -> DataFrame:
    """Outlets with sales in the period, one row per (region, outlet)."""
    return history.select(*_k(keys, REGION, "outlet_id")).distinct()


def region_outlet_count(outlets: DataFrame, keys=()) -> DataFrame:
    """Outlets with sales in the period per region, locked and unknown ones included."""
    return outlets.groupBy(*_k(keys, REGION)).agg(F.count(F.lit(1)).alias("n_region_outlets"))


def locked_outlets(outlets: DataFrame) -> DataFrame:
    return outlets.filter(F.col("lock") == 1).select(F.col("id").alias("outlet_id"))


def drop_locked(df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Rows of ``df`` whose outlet is not locked; a null lock or an unknown outlet stays."""
    return df.join(locked_outlets(outlets), "outlet_id", "left_anti").select(*df.columns)


def scheduled_counts(deliveries: DataFrame, issues: DataFrame, periods: Periods) -> DataFrame:
    """Distinct scheduled retail supply timestamps per title (titles with any only)."""
    d = periods.tag(
        deliveries.filter((F.col("retail") == 1) & F.col("supply_date").isNotNull()), "supply_date")
    i = issues.filter(F.col("title_id").isNotNull()).select(F.col("id").alias("issue_id"), "title_id")
    return (d.join(i, "issue_id").groupBy(*periods.keys, "title_id")
            .agg(F.countDistinct("supply_date").alias("n_scheduled")))


def scheduled_issues(deliveries: DataFrame, issues: DataFrame, periods: Periods) -> DataFrame:
    """Scheduled retail supply times per title of the catalogue, 0 where none."""
    titles = issues.filter(F.col("title_id").isNotNull()).select("title_id").distinct()
    counts = scheduled_counts(deliveries, issues, periods)
    return (titles.join(counts, "title_id", "left")
            .select("title_id", F.coalesce("n_scheduled", F.lit(0)).cast("bigint").alias("n_scheduled")))


def flag_locked(history: DataFrame, outlets: DataFrame) -> DataFrame:
    """History rows with ``_locked``: true for outlets locked for ordering."""
    locked = locked_outlets(outlets).withColumn("_locked", F.lit(True))
    return (history.join(locked, "outlet_id", "left")
            .withColumn("_locked", F.coalesce(F.col("_locked"), F.lit(False))))


def title_figures(flagged: DataFrame, scheduled: DataFrame, prices: DataFrame, keys=()) -> DataFrame:
    """Everything the model knows per (region, title), one row per title active in the region.

    One aggregation over the flagged history gives the regional totals and
    the number of outlets that traded the title (locked ones included) and,
    over unlocked outlets only, ``avg_issues`` and the sum of their sales
    rates. ``region_rate`` divides that sum by all trading outlets, so locked
    outlets lower it; ``region_units`` and ``region_revenue`` are the expected
    copies and revenue of one cell at that rate over the scheduled issues.
    Prices use all history and do not depend on the period key.
    """
    tk = _k(keys, REGION, "title_id")
    open_ = ~F.col("_locked")
    agg = flagged.groupBy(*tk).agg(
        F.coalesce(round_money(F.sum("received_sum")), F.lit(0).cast("decimal(18,2)")).alias("region_received"),
        F.coalesce(round_money(F.sum("sold_sum")), F.lit(0).cast("decimal(18,2)")).alias("region_sold"),
        F.count(F.lit(1)).alias("n_title_outlets"),
        F.avg(F.when(open_, F.col("n_issues").cast("double"))).alias("avg_issues"),
        F.sum(F.when(open_, history_rate(flagged))).alias("_rate_sum"),
    )
    t = (agg.join(scheduled, _k(keys, "title_id"), "left")
         .join(prices, [REGION, "title_id"], "left"))
    n_sched = F.coalesce("n_scheduled", F.lit(0)).cast("bigint")
    rate = ratio("_rate_sum", "n_title_outlets")
    return t.select(*tk, "region_received", "region_sold", "n_title_outlets", "avg_issues",
                    n_sched.alias("n_scheduled"), "price", rate.alias("region_rate"),
                    (rate * n_sched).alias("region_units"), (rate * n_sched * F.col("price")).alias("region_revenue"))


def outlet_figures(flagged: DataFrame, titles: DataFrame, keys=()) -> DataFrame:
    """Per outlet with sales in the period: its lock flag and its totals at its own rates.

    Expected copies and revenue are summed over the outlet's history only,
    since cells that never traded have no rate.
    """
    t = titles.select(*_k(keys, REGION, "title_id"), "n_scheduled", "price")
    units = history_rate(flagged) * F.col("n_scheduled")
    return (flagged.join(t, _k(keys, REGION, "title_id"))
            .groupBy(*_k(keys, REGION, "outlet_id"))
            .agg(F.max("_locked").alias("_locked"),
                 F.sum(units).alias("outlet_total_units"),
                 F.sum(units * F.col("price")).alias("outlet_total_revenue")))


def region_totals(outlet_figs: DataFrame, titles: DataFrame, keys=()) -> DataFrame:
    """Region sums of expected copies and revenue at regional rates, per active outlet.

    Every unlocked outlet of a region has one cell per title of the region,
    all with the same regional figures, so the sum over the region's cells is
    the number of unlocked outlets times the sum over its titles. It is
    divided by all outlets with sales, locked ones included.
    """
    rk = _k(keys, REGION)
    counts = outlet_figs.groupBy(*rk).agg(F.count(F.lit(1)).alias("n_region_outlets"),
                                          F.count(F.when(~F.col("_locked"), 1)).alias("_open"))
    sums = titles.groupBy(*rk).agg(F.sum("region_units").alias("_su"), F.sum("region_revenue").alias("_sr"))
    return sums.join(counts, rk).select(
        *rk, ratio(F.col("_open") * F.col("_su"), "n_region_outlets").alias("region_total_units"),
        ratio(F.col("_open") * F.col("_sr"), "n_region_outlets").alias("region_total_revenue"))


def _region_buckets(outlets: DataFrame, titles: DataFrame, keys, cells_per_bucket: float,
                    outlets_per_bucket: float = float("inf")) -> DataFrame:
    """Per region: its number of titles (``_nt``) and of buckets for so many cells and outlets each (``_nb``)."""
    rk = _k(keys, REGION)
    return (outlets.groupBy(*rk).agg(F.count(F.lit(1)).alias("_no"))
            .join(titles.groupBy(*rk).agg(F.count(F.lit(1)).alias("_nt")), rk)
            .select(*rk, "_nt", F.greatest(F.lit(1), F.ceil(F.col("_no") * F.col("_nt") / F.lit(float(cells_per_bucket))),
                                           F.ceil(F.col("_no") / F.lit(outlets_per_bucket)))
                    .cast("bigint").alias("_nb")))


def _in_every_bucket(titles: DataFrame, buckets: DataFrame, keys, name: str) -> DataFrame:
    """The title list of every region, once for each of its ``_nb`` buckets."""
    return (titles.join(buckets, _k(keys, REGION))
            .withColumn(name, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_nb") - 1))).drop("_nb"))


def pair_outlets_titles(outlets: DataFrame, titles: DataFrame, keys=(),
                        cells_per_task: int = 2_000_000) -> DataFrame:
    """Every outlet of a region paired with every title of the region, with both sides' columns.

    The pairing is an equi-join on region plus a bucket. Each region gets
    ``ceil(outlets * titles / cells_per_task)`` buckets, from the sizes of its
    two lists; its outlets are spread over them by a hash of their id and its
    title list is repeated once per bucket. So however large a region is, no
    task produces much more than ``cells_per_task`` cells, and a small region
    is not replicated at all.
    """
    rk = _k(keys, REGION)
    sizes = _region_buckets(outlets, titles, keys, cells_per_task).drop("_nt")
    o = (outlets.join(sizes, rk).withColumn("_b", F.pmod(F.xxhash64("outlet_id"), F.col("_nb")))
         .drop("_nb"))
    return o.join(_in_every_bucket(titles, sizes, keys, "_b"), [*rk, "_b"]).drop("_b")


# Buckets are dealt out to tasks by a hash, so some tasks get several and others none. With this
# many buckets to a full task and one on average, hardly any is overfull.
_BUCKETS_PER_TASK = 8
# A cell's history is looked up among those of the outlets in its bucket, one after the other.
_OUTLETS_PER_BUCKET = 1000


def place_outlets(outlet_rows: DataFrame, title_rows: DataFrame, keys=(),
                  cells_per_task: int = 2_000_000) -> DataFrame:
    """``outlet_rows`` with the bucket of its region's grid (``_bucket``) that each outlet belongs to.

    Outlets that share a name share a bucket, so that the name's report lines can be
    numbered where they are made. Only a name with more lines than one task
    should hold (``_crowded``) is spread over the buckets, by outlet id. ``_nb`` and
    ``_nt`` are the region's numbers of buckets and titles.
    """
    buckets = _region_buckets(outlet_rows, title_rows, keys, cells_per_task / _BUCKETS_PER_TASK,
                              float(_OUTLETS_PER_BUCKET))
    crowded = F.coalesce(F.col("_lines") > cells_per_task / 4, F.lit(False))
    together = F.coalesce(F.col("_known_outlet"), F.lit(False)) & ~crowded
    spread = F.when(together, F.xxhash64("outlet_name")).otherwise(F.xxhash64("outlet_id"))
    return (outlet_rows.join(buckets, _k(keys, REGION))
            .withColumns({"_bucket": F.pmod(spread, F.col("_nb")), "_crowded": crowded}).drop("_lines"))


def grid_tasks(placed: DataFrame, keys=(), cells_per_task: int = 2_000_000) -> tuple[int, bool]:
    """Tasks that the grid of ``placed`` outlets needs, and whether any name is crowded."""
    buckets = placed.groupBy(*_k(keys, REGION, "_bucket")).agg(F.sum("_nt").alias("cells"),
                                                               F.max("_crowded").alias("crowded"))
    n, cells, crowded = buckets.agg(F.count(F.lit(1)), F.sum("cells"), F.max("crowded")).first()
    usual = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(n, usual), -(-_BUCKETS_PER_TASK * (cells or 0) // cells_per_task)), bool(crowded)


def forecast_cells(placed: DataFrame, title_rows: DataFrame, history: DataFrame, tasks: int, keys=()) -> DataFrame:
    """Every outlet of a region paired with every title of the region, with the history of the cell.

    A grid can have many cells for each one that traded, so it is never shuffled. The
    history is gathered into the title lists first, by outlet for each title of a
    bucket; outlets and titles are then dealt out by region and bucket, and the
    cells are made, completed and later numbered in that place.
    """
    rk, place = _k(keys, REGION), _k(keys, REGION, "_bucket")
    own = (history.join(placed.select(*rk, "outlet_id", "_bucket"), [*rk, "outlet_id"])
           .groupBy(*place, "title_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("outlet_id", F.struct(*HISTORY)))).alias("_own")))
    titles = (_in_every_bucket(title_rows, placed.select(*rk, "_nb").distinct(), keys, "_bucket")
              .join(own, [*place, "title_id"], "left"))
    cells = placed.drop("_nb", "_nt").repartition(tasks, *place).join(titles.repartition(tasks, *place), place)
    return (cells.withColumn("_cell", F.try_element_at("_own", "outlet_id"))
            .select(*[c for c in cells.columns if c != "_own"], *[F.col(f"_cell.{c}").alias(c) for c in HISTORY]))


def outlet_side(outlet_figs: DataFrame, region_tot: DataFrame, outlets: DataFrame, keys=()) -> DataFrame:
    """Per unlocked outlet: its totals, its region's totals, its name and cap.

    ``_known_outlet`` marks outlets present in the catalogue (a known outlet
    can still have a null name).
    """
    names = outlets.select(F.col("id").alias("outlet_id"), F.rtrim("name").alias("outlet_name"), "max_titles",
                           F.lit(True).alias("_known_outlet"))
    return (outlet_figs.filter(~F.col("_locked")).drop("_locked")
            .join(region_tot, _k(keys, REGION), "left")
            .join(names, "outlet_id", "left"))


def title_side(figures: DataFrame, titles: DataFrame) -> DataFrame:
    """Per (region, title): the title's figures, its name and ``_known_title``."""
    names = titles.select(F.col("id").alias("title_id"), F.rtrim("short").alias("title_name"),
                          F.lit(True).alias("_known_title"))
    return figures.join(names, "title_id", "left")


def name_offsets(outlet_rows: DataFrame, title_rows: DataFrame, keys=()) -> DataFrame:
    """Lines of the report before each outlet name of a region, in name order.

    Every known unlocked outlet has one report line per known title of its
    region, so the count of lines per name comes from the two lists alone;
    the running sum is a window over one small row per name. Key columns
    come out prefixed with ``_o_`` so the result joins back to its inputs.
    """
    rk = _k(keys, REGION)
    per_region = (title_rows.filter(F.col("_known_title")).groupBy(*rk)
                  .agg(F.count(F.lit(1)).alias("_titles")))
    per_name = (outlet_rows.filter(F.col("_known_outlet")).groupBy(*rk, "outlet_name")
                .agg(F.count(F.lit(1)).alias("_outlets")))
    counts = per_name.join(per_region, rk).withColumn("_n", F.col("_outlets") * F.col("_titles"))
    wo = (Window.partitionBy(*rk).orderBy(F.col("outlet_name").asc_nulls_first())
          .rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(*[F.col(c).alias(f"_o_{c}") for c in rk], F.col("outlet_name").alias("_o_name"),
                         F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_offset"), F.col("_n").alias("_o_lines"))


def with_name_offsets(outlet_rows: DataFrame, offsets: DataFrame, keys=()) -> DataFrame:
    """``outlet_rows`` with the lines before their name (``_offset``) and those of the name (``_lines``)."""
    rk = _k(keys, REGION)
    cond = [F.col(c) == F.col(f"_o_{c}") for c in rk] + [F.col("outlet_name").eqNullSafe(F.col("_o_name"))]
    return (outlet_rows.join(offsets, cond, "left").withColumnRenamed("_o_lines", "_lines")
            .drop(*[f"_o_{c}" for c in rk], "_o_name"))


def _score(units: str, revenue: str, total_units: str, total_revenue: str, weights) -> Column:
    wu, wr = weights
    tu, tr = F.col(total_units), F.col(total_revenue)
    value = F.lit(wu) * F.col(units) / tu + F.lit(wr) * F.col(revenue) / tr
    return F.when((tu != 0) & (tr != 0), value).otherwise(F.lit(0.0))


def order_quantity(r1: Column, zone: Column, one_copy_low: float = 0.4, fallback_low: float = 0.15) -> Column:
    """Whole copies from the raw quantity, rounded to 9 places first.

    Small but real demand orders one copy; otherwise round half away from zero.
    """
    r = F.round(r1, 9)
    return (F.when((r > one_copy_low) & (r < 1), F.lit(1))
            .when((zone == 2) & (r > fallback_low) & (r <= one_copy_low), F.lit(1))
            .otherwise(F.round(r, 0).cast("int")))


def worksheet(cells: DataFrame, weights=(0.3, 0.7), sell_through: float = 0.7,
              one_copy_low: float = 0.4, fallback_low: float = 0.15) -> DataFrame:
    """Every figure of every cell.

    ``cells`` already carry their title's, outlet's and region's columns and
    their own history. Computed per cell:

    * own history: ``received``, ``sold`` (2 places, null without history),
      ``sold_sum`` and ``n_issues`` (0 without history), ``outlet_rate``;
    * expected demand at the outlet's and the region's rate, and the
      priority ``score_outlet`` / ``score_region``: 30% share of units plus
      70% share of revenue within the outlet and the region;
    * ``zone`` 1 (own history) or 2 (regional fallback) with its ``rate`` and
      ``score``; ``r1`` copies per scheduled issue at the assumed sell-through
      and ``qty`` the whole copies to order.
    """
    own = F.col("received_sum").isNotNull() | F.col("sold_sum").isNotNull()
    n_issues = F.coalesce("n_issues", F.lit(0)).cast("bigint")
    sold_sum = F.coalesce(F.col("sold_sum").cast("double"), F.lit(0.0))
    ws = cells.withColumns({
        "received": round_money("received_sum"),
        "sold": round_money("sold_sum"),
        "sold_sum": sold_sum,
        "n_issues": n_issues,
        "zone": F.when(own, 1).otherwise(2),
    })
    rate = ratio("sold_sum", "n_issues")
    units = rate * F.col("n_scheduled")
    ws = ws.withColumns({
        "outlet_rate": rate,
        "outlet_units": units,
        "outlet_revenue": units * F.col("price"),
    })
    zone1 = F.col("zone") == 1
    score_outlet = _score("outlet_units", "outlet_revenue", "outlet_total_units", "outlet_total_revenue", weights)
    score_region = _score("region_units", "region_revenue", "region_total_units", "region_total_revenue", weights)
    ws = ws.withColumns({
        "score_outlet": score_outlet,
        "score_region": score_region,
        "rate": F.when(zone1, F.col("outlet_rate")).otherwise(F.col("region_rate")),
        "score": F.when(zone1, score_outlet).otherwise(score_region),
    })
    n = F.when(zone1, F.col("n_issues").cast("double")).otherwise(F.col("avg_issues"))
    r1 = F.when(F.col("n_scheduled") != 0,
                F.col("rate") / F.lit(sell_through) / F.col("n_scheduled").cast("double") * n)
    ws = ws.withColumn("r1", r1)
    return ws.withColumn("qty", order_quantity(F.col("r1"), F.col("zone"), one_copy_low, fallback_low))


# --- presentation ---------------------------------------------------

REPORT_COLUMNS = ("region_id", "zone", "outlet_name", "title_name", "price", "received", "sold",
                  "n_issues", "n_scheduled", "score", "r1", "qty", "outlet_id", "title_id", "max_titles")


def forecast_report(cells: DataFrame, keys=()) -> DataFrame:
    """Readable lines; cells of outlets or titles unknown to the catalogues drop out here.

    Zone 1 shows the cell's own received and sold copies and issues; zone 2
    the regional totals per trading outlet and the regional average issues.
    """
    zone1 = F.col("zone") == 1
    n_out = F.coalesce(F.col("n_title_outlets"), F.lit(0))

    def shown(own: str, regional: str) -> Column:
        return (F.when(n_out == 0, F.lit(0.0))
                .when(zone1, F.col(own).cast("double"))
                .otherwise(F.col(regional).cast("double") / n_out.cast("double")))

    extra = [c for c in ("_offset", "_bucket", "_crowded") if c in cells.columns]
    return (cells.filter(F.col("_known_outlet") & F.col("_known_title"))
            .select(*keys, REGION, F.col("zone").cast("int").alias("zone"), "outlet_name", "title_name",
                    "price",
                    shown("received", "region_received").alias("received"),
                    shown("sold", "region_sold").alias("sold"),
                    F.when(zone1, F.col("n_issues").cast("double")).otherwise(F.col("avg_issues")).alias("n_issues"),
                    "n_scheduled", "score", "r1", "qty", "outlet_id", "title_id", "max_titles", *extra))


_POSITION_BITS = 33  # monotonically_increasing_id: partition index above, row position below


def rank_assortment(report: DataFrame, keys=()) -> DataFrame:
    """Number lines per region (``rn``) and per outlet name (``rn0``) by descending score.

    Order: outlet name, score rounded to 9 places descending, title name, then
    outlet and title id; nulls lowest. ``_offset`` is the number of lines of
    the region's earlier outlet names (see :func:`name_offsets`).

    Lines that lie in buckets (see :func:`place_outlets`) have all lines of their name in
    the same task and are numbered there. Those of crowded names, and all lines
    of a report without buckets, are sorted over all tasks.
    """
    if not {"_offset", "_bucket"} <= set(report.columns):
        return _number_sorted(report, keys)
    if "_crowded" not in report.columns:
        return _number_in_place(report, keys)
    return (_number_in_place(report.where(~F.col("_crowded")), keys)
            .unionByName(_number_sorted(report.where("_crowded"), keys)))


def _number_in_place(report: DataFrame, keys) -> DataFrame:
    in_name = Window.partitionBy(*_k(keys, REGION, "_bucket", "outlet_name")).orderBy(
        F.round("score", 9).desc_nulls_last(), F.col("title_name").asc_nulls_first(), "outlet_id", "title_id")
    rn0 = F.row_number().over(in_name).cast("bigint")
    return (report.withColumn("rn0", rn0)
            .select(*keys, *REPORT_COLUMNS, (F.col("_offset") + F.col("rn0")).cast("bigint").alias("rn"), "rn0"))


def _number_sorted(report: DataFrame, keys) -> DataFrame:
    """Numbers from one distributed, range-partitioned sort.

    A name shared by many outlets is split over many tasks: ``rn`` is the
    line's position within the region (lines of the region in earlier sort
    partitions, from a table of one row per region and partition, plus its
    position in its own partition) and ``rn0`` is ``rn`` less the offset.
    Without ``_offset`` the offsets are counted from the report itself.
    """
    rk = _k(keys, REGION)
    if "_offset" not in report.columns:
        counts = report.groupBy(*rk, "outlet_name").agg(F.count(F.lit(1)).alias("_n"))
        wo = (Window.partitionBy(*rk).orderBy(F.col("outlet_name").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
        offsets = counts.select(*[F.col(c).alias(f"_o_{c}") for c in rk], F.col("outlet_name").alias("_o_name"),
                                F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_offset"))
        cond = [F.col(c) == F.col(f"_o_{c}") for c in rk] + [F.col("outlet_name").eqNullSafe(F.col("_o_name"))]
        report = report.join(offsets, cond).drop(*[f"_o_{c}" for c in rk], "_o_name")
    tail = [F.col("title_name").asc_nulls_first(), F.col("outlet_id").asc_nulls_first(),
            F.col("title_id").asc_nulls_first()]
    ordered = (report.withColumn("_score_key", F.round("score", 9))
               .orderBy(*[F.col(c).asc_nulls_first() for c in rk], F.col("outlet_name").asc_nulls_first(),
                        F.col("_score_key").desc_nulls_last(), *tail))
    ids = F.monotonically_increasing_id()
    # The positions are written to the checkpoint folder once, so the count
    # table and the lines read the same positions even if a task is re-run.
    placed = materialize(ordered.withColumns({"_part": F.shiftright(ids, _POSITION_BITS),
                                              "_pos": ids.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))}))
    before = Window.partitionBy(*rk).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (region, sort partition): at most regions + partitions rows,
    # since every partition holds a contiguous run of the sorted regions.
    parts = (placed.groupBy(*rk, "_part").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
             .withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0))))
    rn = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    ranked = placed.join(parts.select(*rk, "_part", "_before", "_first"), [*rk, "_part"])
    ranked = ranked.withColumn("rn", rn)
    return ranked.select(*keys, *REPORT_COLUMNS, "rn", (F.col("rn") - F.col("_offset")).cast("bigint").alias("rn0"))


def cap_assortment(ranked: DataFrame) -> DataFrame:
    """Keep the top ``max_titles`` lines per outlet name; a null cap keeps all."""
    return ranked.filter(F.col("max_titles").isNull() | (F.col("rn0") <= F.col("max_titles")))
