"""The command line lists every job and runs one into an output folder."""

import datetime as dt
import os

import pytest

from tirage import cli
from tirage.config import ForecastParams, NormsParams


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"replenishment_forecast", "workload_norms", "incremental_sales_load", "streaming_issue_sales",
            "workload_trend", "assortment_changes"} <= names
    assert len(names) >= 65


def test_run_writes_the_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    assert cli.main(["run", "region_outlet_count", "--tables", os.path.join(data_dir, "sf0.001"),
                     "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_settings_reach_the_job(spark, data_dir, scratch):
    jobs = cli.jobs()
    given = cli.arguments(jobs["workload_norms"], ["beg=2025-05-01", "min_weight=20", "reports=/x", "dedupe=True"])
    assert given["reports"] == "/x" and given["params"] == NormsParams(
        beg=dt.datetime(2025, 5, 1), min_weight=20.0, dedupe=True)
    given = cli.arguments(jobs["publish_forecast"], ["regions=[7, 8]", "target=/x", "as_of=2025-07-01", "shift=1"])
    assert given == {"regions": [7, 8], "target": "/x", "params": ForecastParams(as_of=dt.date(2025, 7, 1), shift=1)}
    with pytest.raises(ValueError):
        cli.arguments(jobs["title_price"], ["shift=1"])
    root = os.path.join(data_dir, "sf0.001")
    rows = []
    for shift in (0, 1):
        assert cli.main(["run", "period_sales", "--tables", root, "--output", f"{scratch}/out", "--set", f"shift={shift}"]) == 0
        rows.append(spark.read.parquet(f"{scratch}/out").agg({"supply_date": "max"}).first()[0])
    assert rows[1] < dt.datetime(2025, 4, 15) <= rows[0] < dt.datetime(2025, 5, 15)
