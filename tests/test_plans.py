"""Plan shape: no Python on the executors, no cartesian products, no window or
exchange that puts a whole table into one task, and filters that reach the scan."""

import os
import re

import pytest

from tirage.functions.periods import forecast_periods
from tirage.plans import forecast, loads, norms


def physical(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = {
    "replenishment_forecast": forecast.run_replenishment_forecast,
    "rolling_forecast": forecast.run_rolling_forecast,
    "dispatch_facts": norms.run_dispatch_facts,
    "workload_by_dispatch": norms.run_workload_by_dispatch,
    "monthly_workload_norms": norms.run_monthly_workload_norms,
    "sack_lines_flatten": loads.run_sack_lines_flatten,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_distributed(spark, data_dir, name):
    plan = physical(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "SinglePartition"):
        assert bad not in plan, bad
    for line in plan.splitlines():
        if "windowspecdefinition(" in line:
            assert "windowspecdefinition(ORDER BY" not in line, line


def test_period_filters_reach_the_scans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = forecast.ForecastPlan(forecast.Tables(spark, root), materialize=False)
    text = physical(plan.history)
    assert "PushedFilters: [" in text and "GreaterThanOrEqual(supply_date" in text
    assert "LessThan(supply_date" in text and "EqualTo(ready,1)" in text
    text = physical(norms.build_norms(norms.Tables(spark, root)).dispatches)
    assert "GreaterThanOrEqual(sent_at" in text and "LessThanOrEqual(sent_at" in text


GRIDS = {
    "assortment_changes": forecast.run_assortment_changes,
    "cap_assortment": forecast.run_cap_assortment,
    "cold_start_fallback": forecast.run_cold_start_fallback,
    "forecast_order_totals": forecast.run_forecast_order_totals,
    "forecast_report": forecast.run_forecast_report,
    "rank_assortment": forecast.run_rank_assortment,
    "replenishment_forecast": forecast.run_replenishment_forecast,
    "rolling_forecast": forecast.run_rolling_forecast,
}


@pytest.mark.parametrize("name", sorted(GRIDS))
def test_the_grid_of_outlets_by_titles_is_never_shuffled(spark, data_dir, name):
    """No exchange lies between the join that makes the cells and what reads the finished lines."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        df = GRIDS[name](spark, os.path.join(data_dir, "sf0.001"))
        lines = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    made = [i for i, line in enumerate(lines) if re.search(r"Join \[(shift#\d+, )?region_id#\d+L, _bucket#\d+L\], ", line)]
    assert made, "the cells are not made in this plan"
    # What is summed up or numbered by then may move.
    top = max((i for i, line in enumerate(lines[:made[0]]) if re.search(r"row_number\(\)|partial_", line)), default=0)
    assert not [line for line in lines[top:made[0]] if "Exchange" in line]


def test_sales_rows_are_shuffled_once_however_many_periods_hold_them(spark, data_dir):
    periods = forecast_periods(forecast.STANDING.as_of, tuple(range(6)), key_col="shift")
    plan = forecast.ForecastPlan(forecast.Tables(spark, os.path.join(data_dir, "sf0.001")), periods=periods,
                                 materialize=False)
    text = plan.history._sc._jvm.PythonSQLUtils.explainString(plan.history._jdf.queryExecution(), "simple")
    lines = text.splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange" in line]
    repeats = [i for i, line in enumerate(lines) if "Generate explode" in line]
    assert len(shuffles) == len(repeats) == 1
    assert repeats < shuffles  # lower lines run first


def test_reading_the_published_forecast_moves_no_rows(spark, data_dir):
    assert "hashpartitioning" not in physical(loads.run_publish_forecast(spark, os.path.join(data_dir, "sf0.001")))
