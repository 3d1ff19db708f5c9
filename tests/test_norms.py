"""The workload norms on small hand-made inputs: a worked example, the edge rules and its laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.frames import tables, ts
from tests.oracle import frames_differ
from tirage.config import NormsParams
from tirage.functions.columns import pages, pages_per
from tirage.functions.periods import month_periods
from tirage.operators import norms as op
from tirage.plans import norms as nm
from tirage.sources import Tables

PARAMS = NormsParams(beg=dt.datetime(2019, 3, 1), end=dt.datetime(2019, 4, 1), as_of=dt.datetime(2020, 1, 1),
                     min_weight=20.0, limit=1000.0)


def example(spark, dispatches=None, sacks=None, sort_links=(), points=None):
    """One non-retail receipt and one non-retail dispatch on a line-sorted number."""
    return tables(
        spark,
        issues=[(1, 10, None, 200.0, 10), (2, 10, None, 10.0, 0), (3, 706, None, 100.0, 5)],
        publications=[(10, "T10"), (706, "Catalogue")],
        receipts=[(1, 0, ts("2019-03-05"), 1, [(1, 1500, 0, 200.0), (2, 100, 0, 10.0), (3, 50, 0, 100.0)])],
        dispatches=dispatches or [(1, 1, 50, 5, 50, 5, 1, 1, "trip 1", "7/L1", ts("2019-03-10"), 0)],
        sacks=sacks or [
            (1, 1, [(1, 25), (2, 7)], [(1, ts("2019-03-15"), [(1, 1, 25)])]),
            (2, 1, [(1, 10), (3, 5)], None),
        ],
        send_points=points or [(1, "P1", 1, 1)],
        routes=[(1, "R1", "7", None, None)],
        form_links=[(5, 1), (5, 7)],
        sort_links=list(sort_links),
    )


def test_worked_example(spark):
    out = nm.build_norms(example(spark), PARAMS).report().collect()
    got = {r.product: r for r in out}
    assert set(got) == {"МАП под кр тир", "МАП под лист"}
    big, flyer = got["МАП под кр тир"], got["МАП под лист"]
    assert (big.rettype, big.sort) == (0, "линия")
    assert big.f16_totcnt == pytest.approx(0.5) and big.checked_totcnt == 25
    assert big.inv_totcnt == pytest.approx(0.5) and big.sack_totcnt == pytest.approx(1.0)
    assert (big.pickpk_totcnt, big.pkinpick_totcnt, big.pickex_totcnt, big.exinpick_totcnt) == (2, 3, 1, 5)
    assert big.pack4comis_totcnt == pytest.approx(3.5) and big.out_wt == pytest.approx(7.0)
    assert big.sleeve_kg == pytest.approx(0.035) and big.f16_paper == pytest.approx(1.0) and big.itemcnt == 1
    assert flyer.f16_totcnt == pytest.approx(0.25) and flyer.checked_totcnt is None
    assert flyer.sack_totcnt == pytest.approx(0.5) and flyer.pkinpick_totcnt == 0
    assert flyer.out_wt == pytest.approx(0.07) and flyer.sleeve_kg == pytest.approx(0.008925)
    assert flyer.f16_paper == pytest.approx(0.5)


def test_repeated_check_doubles_the_line_unless_deduplicated(spark):
    sacks = [(1, 1, [(1, 25), (2, 7)], [(1, ts("2019-03-15"), [(1, 1, 25)]), (2, ts("2019-03-16"), [(2, 1, 25)])]),
             (2, 1, [(1, 10), (3, 5)], None)]
    t = example(spark, sacks=sacks)
    plain = {r.product: r for r in nm.build_norms(t, PARAMS).report().collect()}
    dedup = {r.product: r for r in nm.build_norms(t, NormsParams(**{**PARAMS.__dict__, "dedupe": True}))
             .report().collect()}
    assert plain["МАП под кр тир"].checked_totcnt == 50 and plain["МАП под кр тир"].f16_totcnt == pytest.approx(0.75)
    assert dedup["МАП под кр тир"].checked_totcnt == 50 and dedup["МАП под кр тир"].f16_totcnt == pytest.approx(0.5)


def test_dispatch_on_end_counts_but_check_on_end_does_not(spark):
    disp = [(1, 1, 50, 5, 50, 5, 1, 1, "trip 1", "7/L1", ts("2019-04-01"), 0)]
    sacks = [(1, 1, [(1, 25)], [(1, ts("2019-04-01"), [(1, 1, 25)])])]
    t = example(spark, dispatches=disp, sacks=sacks)
    out = nm.build_norms(t, PARAMS).report().collect()
    assert len(out) == 1 and out[0].checked_totcnt is None and out[0].inv_totcnt == pytest.approx(1.0)


@pytest.mark.parametrize("number,kept,sort,doc", [
    ("1/В", False, "ручная", "/В"), ("1/B", True, "ручная", "/B"), ("В1/L", True, "линия", "/L"),
    ("831498/l1", True, "линия", "/l1"), ("5", True, "ручная", "Нет"), (None, False, "ручная", None),
])
def test_document_number_rules(spark, number, kept, sort, doc):
    df = spark.createDataFrame([(number,)], "number string")
    r = df.select(op.sort_mode("number").alias("s"), op.doc_type("number").alias("d")).first()
    assert (r.s, r.d) == (sort, doc)
    disp = [(1, 1, 50, 5, 50, 5, 1, 1, "trip 1", number, ts("2019-03-10"), 0)]
    out = nm.build_norms(example(spark, dispatches=disp), PARAMS).report().collect()
    assert bool(out) == kept


def test_retail_sort_type_takes_the_earliest_live_link(spark):
    disp = [(1, 1, 50, 5, 50, 5, 1, 1, "trip 1", "7/L1", ts("2019-03-10"), 1),
            (2, 1, 50, 5, 50, 5, 2, 1, "trip 1", "8/L1", ts("2019-03-10"), 1),
            (3, 1, 50, 5, 50, 5, 1, 1, "trip 1", "В9/L1", ts("2019-03-10"), 1)]
    links = [(1, 4, None), (1, 2, ts("2019-06-01")), (1, 1, ts("2019-03-10")), (2, None, ts("2019-05-01")),
             (2, 3, ts("2019-05-01"))]
    points = [(1, "P1", 1, 1), (2, "P2", 1, 2)]
    plan = nm.build_norms(example(spark, dispatches=disp, sort_links=links, points=points), PARAMS)
    got = {r.dispatch_id: r.sort_type_id for r in plan.sort_types.collect()}
    assert got == {1: 2, 2: 3}


@pytest.mark.parametrize("n,first,per,expected", [(32, 32, 40, 1), (33, 32, 40, 2), (72, 32, 40, 2),
                                                  (73, 32, 40, 3), (0, 32, 40, 1)])
def test_continued_pages(spark, n, first, per, expected):
    df = spark.createDataFrame([(n,)], "n long")
    assert df.select(pages("n", first, per).alias("p")).first().p == expected


@pytest.mark.parametrize("n,per,expected", [(14, 14, 1), (15, 14, 2), (32, 32, 1), (33, 32, 2), (34, 34, 1),
                                            (35, 34, 2), (0, 32, 0)])
def test_pages_per_capacity(spark, n, per, expected):
    df = spark.createDataFrame([(n,)], "n long")
    assert df.select(pages_per("n", per).alias("p")).first().p == expected


@pytest.mark.parametrize("wagon,label", [("7", "ПВ 007"), ("12  ", "ПВ 012"), ("1234", "ПВ 123"), (None, None)])
def test_wagon_station_label(spark, wagon, label):
    df = spark.createDataFrame([(wagon,)], "w string")
    assert df.select(op.wagon_station(F.col("w")).alias("x")).first().x == label


@pytest.mark.parametrize("qty,pack,expected", [
    (25, 10, (1, 2, 1, 5, 2.5)), (20, 10, (1, 2, 0, 0, 2.0)), (3, 10, (0, 0, 1, 3, 0.3)),
    (7, 0, (0, 0, 0, 0, 0.0)), (7, None, (0, 0, 0, 0, 0.0)), (None, 10, (0, None, 0, None, None)),
])
def test_pick_breakdown(spark, qty, pack, expected):
    df = spark.createDataFrame([(qty, pack)], "qty int, pack int")
    cols = op.pick_breakdown("qty", "pack")
    r = df.select(*[cols[c].alias(c) for c in ("pickpk", "pkinpick", "pickex", "exinpick", "pack4comis")]).first()
    assert tuple(r) == pytest.approx(expected) if None not in expected else tuple(r) == expected
    if qty is not None and pack:
        assert r.pkinpick * pack + r.exinpick == qty


def test_shares_add_up_to_one_per_dispatch_and_sack(spark, data_dir):
    shares = nm.run_allocation_shares(spark, os.path.join(data_dir, "sf0.01"))
    for key, col in (("dispatch_id", "dispatch_share"), ("sack_id", "sack_share")):
        sums = shares.groupBy(key).agg(F.sum(col).alias("s")).collect()
        assert sums and all(r.s == pytest.approx(1.0) for r in sums)


def test_monthly_report_equals_single_month_runs(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    months = month_periods(2025, months=(3, 4, 12))
    monthly = nm.build_norms(t, NormsParams(), months).report().toPandas()
    for (key, beg, end) in months.bounds:
        single = nm.build_norms(t, NormsParams(beg=beg, end=end)).report().toPandas()
        part = monthly[monthly["month"].astype(str) == key].drop(columns=["month"])
        assert len(part) > 0
        assert not frames_differ(part, single)


def test_approximate_item_count_is_close_and_exact_when_small(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = nm.run_workload_norms(spark, root).select("rettype", "product", "sort", "itemcnt").toPandas()
    approx = nm.run_approx_workload_itemcnt(spark, root).toPandas()
    assert len(exact) == len(approx) > 0
    assert sorted(exact["itemcnt"]) == sorted(approx["approx_itemcnt"].astype(int))


def test_null_and_zero_sort_types_stay_two_rows_shown_as_zero(spark):
    disp = [(1, 1, 50, 5, 50, 5, 1, 1, "trip 1", "7/L1", ts("2019-03-10"), 1),
            (2, 1, 50, 5, 50, 5, 2, 1, "trip 1", "8/L1", ts("2019-03-10"), 1)]
    sacks = [(1, 1, [(1, 25)], None), (2, 2, [(1, 10)], None)]
    receipts_retail = [(1, 1, ts("2019-03-05"), 1, [(1, 1500, 0, 200.0)])]
    t = example(spark, dispatches=disp, sacks=sacks, sort_links=[(1, 0, None)],
                points=[(1, "P1", 1, 1), (2, "P2", 1, 2)])
    t.__dict__["receipts"] = spark.createDataFrame(receipts_retail, t.receipts.schema)
    out = nm.build_norms(t, PARAMS).report().collect()
    assert [(r.rettype, r.product) for r in out] == [(0, "МАП роз"), (0, "МАП роз")]


def test_item_with_only_null_corrections_is_not_active(spark):
    t = example(spark)
    rows = [(1, 0, ts("2019-03-05"), 1, [(1, 1500, None, 200.0), (2, 100, 0, 10.0)])]
    t.__dict__["receipts"] = spark.createDataFrame(rows, t.receipts.schema)
    items = {r.item_id for r in nm.build_norms(t, PARAMS).items.collect()}
    assert items == {2}


def test_workload_trend_follows_the_monthly_report(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    trend = nm.workload_trend(t).toPandas()
    monthly = nm.monthly_workload_norms(t).toPandas()
    assert len(trend) == len(monthly) * len(nm.MEASURES)
    rows = trend[trend["measure"] == "inv_totcnt"]
    assert sorted(rows["value"].round(9)) == sorted(monthly["inv_totcnt"].round(9))
    for r in rows.itertuples():
        if r.previous == r.previous and r.previous is not None:
            assert r.change == pytest.approx(r.value - r.previous)
    assert rows["previous"].notna().any()
    # Where a shown group is unique, its previous value is last month's report value.
    key = ["rettype", "product", "sort"]
    unique = monthly.groupby(["month", *key]).filter(lambda g: len(g) == 1)
    value = {(str(r.month), r.rettype, r.product, r.sort): r.inv_totcnt for r in unique.itertuples()}
    checked = 0
    for r in rows.itertuples():
        here = (str(r.month), r.rettype, r.product, r.sort)
        month = r.month
        before = (str(month.replace(month=month.month - 1)) if month.month > 1 else None, *here[1:])
        if here in value and before in value and r.previous == r.previous:
            assert r.previous == pytest.approx(value[before])
            checked += 1
    assert checked > 0


def test_check_without_lines_leaves_the_sacks_other_checks(spark):
    row = spark.sql("""SELECT array(
        named_struct('checked_at', TIMESTAMP_NTZ'2025-03-02', 'lines', NULL),
        named_struct('checked_at', TIMESTAMP_NTZ'2025-03-03', 'lines', array(named_struct('issue_id', 5L, 'qty', 4))))
        AS checks""")
    line = F.array(F.struct(F.lit(5).alias("issue_id"), F.lit(6).alias("qty")))
    found = row.select(op.lines_with_checks(
        line, F.col("checks"), F.lit("2025-03-01").cast("timestamp_ntz"), F.lit("2025-04-01").cast("timestamp_ntz")))
    assert [(x.line_no, x.qty, x.checked) for x in found.first()[0]] == [(1, 6, [4])]
