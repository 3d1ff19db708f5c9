"""Jobs built on the forecast and on the stock tables: hand-made rows and laws (the SQL is compared elsewhere)."""

import dataclasses
import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.frames import tables, ts
from tirage.operators.running import total_before
from tirage.plans import learned, orders, stock
from tirage.sources import Tables


def test_running_totals_of_a_group_spread_over_many_parts(spark):
    pick = random.Random(1)
    rows = [(pick.choice([1, 1, 1, 1, 2, None]), i, pick.randrange(9)) for i in range(3000)]
    table = spark.createDataFrame(rows, "g long, i long, v long").repartition(7)
    # Several ranges, so that the large group lies in more than one of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = total_before(table, ["g"], [F.col("i").desc()], "v", "before").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    totals, expected = {}, {}
    for g, i, v in sorted(rows, key=lambda r: -r[1]):
        expected[i] = totals.get(g, 0)
        totals[g] = expected[i] + v
    assert {r.i: r.before for r in found} == expected


def test_shortage_laws_and_one_issue_wanted_by_every_outlet(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    rows = orders.shortage_allocation(t).collect()
    by_issue = {}
    for r in rows:
        by_issue.setdefault(r.issue_id, []).append(r)
    assert len(by_issue) > 10
    for issue in by_issue.values():
        assert sum(r.allocated for r in issue) == min(max(issue[0].available, 0), sum(r.wanted for r in issue))
        assert sum(0 < r.allocated < r.wanted for r in issue) <= 1

    outlets = range(1, 41)
    one = tables(
        spark,
        outlet_sales=[(1, o, 10, 101, ts("2025-03-01"), Decimal(9), Decimal(-o) / 5, 5.0, 1, ts("2025-03-02")) for o in outlets],
        post_offices=[(o, f"{o:06}", 0, None) for o in outlets], publications=[(10, "Daily")],
        issues=[(101, 10, None, 100.0, 10), (102, 10, None, 100.0, 10)],
        contract_deliveries=[(1, 1, 1, 1, 101, ts("2025-03-01"))],
        receipts=[(1, 1, ts("2025-06-10"), 1, [(102, 50, None, None), (102, None, -3, None), (None, 5, 0, None)]),
                  (2, 1, ts("2025-09-10"), 1, [(102, 50, 0, None)])])
    found = orders.shortage_allocation(one).collect()
    assert {(r.issue_id, r.available) for r in found} == {(102, 47)} and sum(r.allocated for r in found) == 47
    assert len(found) == len({r.outlet_id for r in found}) > 30


def test_workload_plan_and_backtest_laws(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    plan = orders.order_workload_plan(t).join(t.issues.select(F.col("id").alias("issue_id"), "pack_size"), "issue_id")
    packed = plan.where("pack_size > 0")
    assert packed.count() == packed.where("packs * pack_size + loose_copies = copies").count() > 0
    test = orders.forecast_backtest(t)
    assert test.where("ordered - sold <> surplus - shortage").count() == 0
    looser = dataclasses.replace(orders.BACKTEST, sell_through=0.5, one_copy_low=0.9)
    assert orders.forecast_backtest(t, looser).agg(F.sum("ordered")).first() != test.agg(F.sum("ordered")).first()


def test_checks_are_compared_one_by_one(spark):
    day = ts("2025-03-01")
    found = stock.weight_check_discrepancies(tables(
        spark, issues=[(5, 1, None, 200.0, 1)],
        sacks=[(1, 1, [(5, 3), (5, 4), (6, 2), (None, 9)], [
            (7, day, [(1, 5, 3)]), (7, day, [(2, 5, 4), (3, None, 8)]),  # together one check that agrees
            (8, day, [(1, 5, 6), (2, 9, None)]), (None, day, [(1, 6, 1)]), (None, day, None), (None, day, [(1, 6, 2)])]),
            (2, 1, [], None), (3, 1, [], [(1, day, [(1, 6, 2), (2, 6, None)])])])).collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, 8, 5, 6, 7, -1, -0.2), (1, None, 6, 3, 2, 1, None), (3, 1, 6, 2, 0, 2, None)]


def test_stock_and_punctuality_dates_and_variants(spark):
    t = tables(
        spark, issues=[(1, 1, None, None, None), (2, 1, 1, None, None), (3, 1, 2, None, None)],
        receipts=[(1, 1, ts("2025-03-03 09:00"), 1, [(2, 5, -1, None), (2, 5, -1, None), (None, 1, 1, None)]),
                  (2, None, None, 16, [(3, 2, None, None)]), (3, 1, ts("2025-03-01"), 4, [(1, 100, 0, None)])],
        dispatches=[(1, *[None] * 8, "n", day, 1) for day in [None]], sacks=[(1, 1, [(1, 3)], None), (2, 99, [(3, 4)], None)],
        outlet_sales=[(None, None, None, 1, None, Decimal(2), Decimal(-1), None, 1, ts("2025-01-01"))],
        contract_deliveries=[(1, 1, 1, 1, 2, ts("2025-03-01 23:00")), (1, 1, 1, 1, 2, ts("2025-03-09")), (1, 1, 1, 1, 1, ts("2025-03-01")),
                             (2, 1, 1, 1, 3, None), (3, 1, 1, 1, 2, ts("2026-01-01"))])
    assert {tuple(r) for r in stock.issue_stock_balance(t).collect()} == {
        (1, 1, 8, 3, 5, Decimal("2.00"), Decimal("1.00")), (None, 2, 2, 4, -2, Decimal("0.00"), Decimal("0.00"))}
    assert [tuple(r) for r in stock.supply_punctuality(t).collect()] == [(1, 2, 1, 1, 2.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_learned_sales_are_nearer_than_the_mean(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    first, last = dt.date(2025, 2, 15), dt.date(2025, 5, 15)
    found = learned.learned_sales_forecast(t, first, last).toPandas()
    past = learned.learned_sales_forecast(t, dt.date(2020, 1, 1), first).toPandas()
    known = found[found.actual.notna()]
    actual, mean = known.actual.astype(float), past.actual.dropna().astype(float).mean()
    assert found.predicted.notna().all() and (found.predicted >= 0).all() and (past.predicted == 0).all()
    assert (known.predicted - actual).abs().sum() <= 0.8 * (mean - actual).abs().sum()

    # What is sold in the predicted period changes no prediction.
    coming = F.col("supply_date") >= F.lit(first)
    other = Tables.from_frames(spark, {"outlet_sales": t.outlet_sales.withColumns({
        c: F.when(coming, F.lit(77)).otherwise(F.col(c)) for c in ("received", "sold", "retail_price")})})
    keys = ["region_id", "outlet_id", "title_id", "issue_id", "supply_date"]
    again = learned.learned_sales_forecast(other, first, last).toPandas()
    both = found.merge(again, on=keys)
    assert len(both) == len(found) and (both.predicted_x - both.predicted_y).abs().max() < 1e-9
