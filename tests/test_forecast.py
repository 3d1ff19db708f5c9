"""The forecast on small hand-made inputs: a worked example, the edge rules and its laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.frames import tables, ts
from tests.oracle import frames_differ
from tirage.config import ForecastParams
from tirage.functions.periods import forecast_period
from tirage.operators.forecast import order_quantity
from tirage.plans import forecast as fc
from tirage.sources import Tables

AS_OF = dt.date(2019, 6, 10)


def example(spark, extra_sales=(), extra_deliveries=(), outlets=None):
    """Region 1, outlets A, B and C (C locked), titles Daily (10) and Weekly (20)."""
    sales = [
        (1, 1, 10, 101, ts("2019-03-01"), 10, -10, 50.0, 1, ts("2019-03-02")),
        (1, 1, 10, 102, ts("2019-04-01"), 10, -4, 50.0, 1, ts("2019-04-02")),
        (1, 1, 20, 201, ts("2019-03-01"), 5, -1, 100.0, 1, ts("2019-03-02")),
        (1, 2, 10, 101, ts("2019-03-01"), 8, -2, 50.0, 1, ts("2019-03-02")),
        (1, 3, 20, 201, ts("2019-03-01"), 6, -3, 100.0, 1, ts("2019-03-02")),
        (1, 1, 10, 101, ts("2018-01-01"), 1, -1, 60.0, 0, ts("2018-01-02")),
        *extra_sales,
    ]
    sales = [(*r[:5], _dec(r[5]), _dec(r[6]), *r[7:]) for r in sales]
    deliveries = [
        (1, 1, 1, 1, 101, ts("2019-03-01")), (1, 1, 1, 1, 102, ts("2019-04-01")),
        (1, 1, 1, 2, 201, ts("2019-03-01")), (1, 1, 1, 2, 202, ts("2019-04-01")),
        *extra_deliveries,
    ]
    return tables(
        spark,
        outlet_sales=sales,
        post_offices=outlets or [(1, "A", 0, None), (2, "B", 0, None), (3, "C", 1, None)],
        publications=[(10, "Daily"), (20, "Weekly"), (30, "Monthly")],
        issues=[(101, 10, None, 100.0, 10), (102, 10, None, 100.0, 10), (201, 20, None, 50.0, 5),
                (202, 20, None, 50.0, 5), (301, 30, None, 50.0, 5)],
        contract_deliveries=deliveries,
    )


def _dec(v):
    from decimal import Decimal
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def rows(df):
    return [r.asDict() for r in df.orderBy("region_id", "rn").collect()]


def test_period_starts_on_the_fifteenth_four_months_back():
    assert forecast_period(dt.date(2025, 6, 10)) == (dt.datetime(2025, 2, 15), dt.datetime(2025, 5, 15))
    assert forecast_period(dt.date(2025, 6, 10), 5) == (dt.datetime(2024, 9, 15), dt.datetime(2024, 12, 15))
    # Early in the year the start month's own year is used; the legacy rule is a year ahead.
    assert forecast_period(dt.date(2019, 4, 15))[0] == dt.datetime(2018, 12, 15)
    assert forecast_period(dt.date(2019, 4, 15), legacy_year=True)[0] == dt.datetime(2019, 12, 15)


def test_worked_example(spark):
    out = rows(fc.replenishment_forecast(example(spark), ForecastParams(as_of=AS_OF)))
    got = [(r["rn"], r["rn0"], r["zone"], r["outlet_name"], r["title_name"], r["price"], r["received"],
            r["sold"], r["n_issues"], r["n_scheduled"], round(r["score"], 6), round(r["r1"], 6), r["qty"])
           for r in out]
    assert got == [
        (1, 1, 1, "A", "Daily", 60.0, 20.0, 16.0, 2.0, 2, 0.845977, 11.428571, 11),
        (2, 2, 1, "A", "Weekly", 100.0, 5.0, 1.0, 1.0, 2, 0.154023, 0.714286, 1),
        (3, 1, 1, "B", "Daily", 60.0, 8.0, 2.0, 1.0, 2, 1.0, 1.428571, 1),
        (4, 2, 2, "B", "Weekly", 100.0, 5.5, 2.0, 1.0, 2, 0.190909, 0.357143, 1),
    ]


def test_sale_on_period_start_counts_and_on_its_end_does_not(spark):
    extra = [(1, 2, 20, 202, ts("2019-02-15"), 4, -4, 100.0, 1, ts("2019-02-16")),
             (1, 2, 10, 102, ts("2019-05-15"), 9, -9, 50.0, 1, ts("2019-05-16"))]
    plan = fc.ForecastPlan(example(spark, extra), ForecastParams(as_of=AS_OF))
    keys = {(r.outlet_id, r.issue_id) for r in plan.period.collect()}
    assert (2, 202) in keys and (2, 102) not in keys


def test_title_without_schedule_gets_no_quantity(spark):
    extra = [(1, 1, 30, 301, ts("2019-03-05"), 3, -1, 20.0, 1, ts("2019-03-06"))]
    out = fc.replenishment_forecast(example(spark, extra), ForecastParams(as_of=AS_OF))
    monthly = [r for r in out.collect() if r.title_id == 30]
    assert monthly and all(r.n_scheduled == 0 and r.r1 is None and r.qty is None for r in monthly)


def test_namesakes_share_one_numbering_and_a_null_cap_keeps_all(spark):
    outlets = [(1, "A", 0, None), (2, "A  ", 0, 1), (3, "C", 1, None)]
    plan = fc.ForecastPlan(example(spark, outlets=outlets), ForecastParams(as_of=AS_OF))
    ranked = plan.ranked.collect()
    assert sorted(r.rn0 for r in ranked) == [1, 2, 3, 4]
    assert {r.outlet_name for r in ranked} == {"A"}
    capped = fc.op.cap_assortment(plan.ranked).collect()
    assert len(capped) == 3  # outlet 2 keeps only its rn0 = 1 line; outlet 1 has no cap


@pytest.mark.parametrize("r1,zone,qty", [
    (0.15, 1, 0), (0.16, 1, 0), (0.4, 1, 0), (0.41, 1, 1), (2.5, 1, 3), (-0.6, 1, -1), (None, 1, None),
    (0.15, 2, 0), (0.16, 2, 1), (0.4, 2, 1), (0.41, 2, 1), (2.5, 2, 3), (-0.6, 2, -1), (None, 2, None),
    (0.4000000000001, 1, 0),
])
def test_rounding_rule(spark, r1, zone, qty):
    df = spark.createDataFrame([(r1, zone)], "r1 double, zone int")
    assert df.select(order_quantity(F.col("r1"), F.col("zone")).alias("q")).first().q == qty


def test_scores_sum_to_one_per_outlet(spark, data_dir):
    plan = fc.ForecastPlan(Tables(spark, os.path.join(data_dir, "sf0.001")))
    ws = plan.worksheet
    sums = (ws.filter(F.col("outlet_total_units").isNotNull() & (F.col("outlet_total_units") != 0)
                      & (F.col("outlet_total_revenue") != 0) & F.col("price").isNotNull())
            .groupBy("region_id", "outlet_id").agg(F.sum("score_outlet").alias("s")).collect())
    assert sums
    priced = {(r.region_id, r.outlet_id) for r in ws.filter(F.col("outlet_rate").isNotNull()
                                                            & F.col("price").isNull()).collect()}
    for r in sums:
        if (r.region_id, r.outlet_id) not in priced:
            assert r.s == pytest.approx(1.0)


def test_region_forecast_equals_its_rows_of_the_full_run(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    full = fc.replenishment_forecast(t)
    region = fc.default_region(t)
    one = fc.region_forecast(t, region).toPandas()
    assert len(one) > 0
    assert not frames_differ(one, full.filter(F.col("region_id") == region).toPandas())


def test_rolling_forecast_equals_single_shift_runs(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    rolling = fc.rolling_forecast(t, shifts=(0, 2, 5))
    for shift in (0, 2, 5):
        single = fc.replenishment_forecast(t, ForecastParams(shift=shift)).toPandas()
        part = rolling.filter(F.col("shift") == shift).drop("shift").toPandas()
        assert len(part) > 0
        assert not frames_differ(part, single)


def test_approximate_reach_is_close_and_exact_when_small(spark, data_dir):
    plan = fc.ForecastPlan(Tables(spark, os.path.join(data_dir, "sf0.01")))
    exact = plan.period.groupBy("region_id", "title_id").agg(F.countDistinct("outlet_id").alias("n"))
    both = exact.join(fc.approx_title_reach(plan.period), ["region_id", "title_id"], "full").collect()
    assert both
    for r in both:
        assert r.n is not None and r.approx_outlets is not None
        if r.n <= 100:
            assert r.approx_outlets == r.n
        assert abs(r.approx_outlets - r.n) <= 0.05 * r.n


def test_title_sold_only_by_a_locked_outlet_falls_back_with_no_quantity(spark):
    extra = [(1, 3, 30, 301, ts("2019-03-05"), 3, -1, 20.0, 1, ts("2019-03-06"))]
    deliveries = [(1, 1, 1, 3, 301, ts("2019-03-05"))]
    out = fc.replenishment_forecast(example(spark, extra, deliveries), ForecastParams(as_of=AS_OF)).collect()
    monthly = [r for r in out if r.title_id == 30]
    assert {r.outlet_name for r in monthly} == {"A", "B"}
    assert all(r.zone == 2 and r.r1 is None and r.qty is None and r.n_issues is None for r in monthly)


def test_numbering_equals_windows_also_for_a_name_over_several_sort_partitions(spark, data_dir):
    plan = fc.ForecastPlan(Tables(spark, os.path.join(data_dir, "sf0.01")))
    one_name = plan.report.drop("_offset").withColumn("outlet_name", F.lit(None).cast("string"))
    for report in (plan.report, plan.report.drop("_offset"), one_name):
        in_name = "round(score, 9) DESC NULLS LAST, title_name, outlet_id, title_id"
        expected = report.drop("_offset").selectExpr(
            "*", f"CAST(row_number() OVER (PARTITION BY region_id ORDER BY outlet_name, {in_name}) AS bigint) AS rn",
            f"CAST(row_number() OVER (PARTITION BY region_id, outlet_name ORDER BY {in_name}) AS bigint) AS rn0")
        numbered = fc.op.rank_assortment(report, plan.keys)
        assert numbered.count() > 0
        assert not frames_differ(numbered.toPandas(), expected.select(numbered.columns).toPandas())


def test_a_title_list_is_repeated_at_most_eight_times_per_full_task(spark, data_dir):
    plan = fc.ForecastPlan(Tables(spark, os.path.join(data_dir, "sf0.001")), ForecastParams(grid_cells_per_task=160))
    regions = plan.outlet_rows.groupBy("region_id", "_nb", "_nt").count().collect()
    assert max(r["_nb"] for r in regions) > 1
    for r in regions:
        assert (r["_nb"] - 1) * 160 < 8 * r["count"] * r["_nt"]


@pytest.mark.parametrize("partitions,cells", [(1, 10_000_000), (13, 7)])
def test_results_do_not_depend_on_partitioning(spark, data_dir, partitions, cells):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    base = fc.replenishment_forecast(t).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        other = fc.replenishment_forecast(t, ForecastParams(grid_cells_per_task=cells)).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(base) > 0
    assert not frames_differ(other, base)


def test_assortment_changes_equal_the_difference_of_two_capped_runs(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    key = ["region_id", "outlet_id", "title_id"]
    now = fc.op.cap_assortment(fc.replenishment_forecast(t, ForecastParams(shift=0))).select(*key)
    before = fc.op.cap_assortment(fc.replenishment_forecast(t, ForecastParams(shift=1))).select(*key)
    changes = fc.assortment_changes(t)
    entered = {tuple(r) for r in now.subtract(before).collect()}
    left = {tuple(r) for r in before.subtract(now).collect()}
    got_entered = {tuple(r)[:3] for r in changes.filter(F.col("change") == "entered").collect()}
    got_left = {tuple(r)[:3] for r in changes.filter(F.col("change") == "left").collect()}
    assert entered or left
    assert got_entered == entered and got_left == left
