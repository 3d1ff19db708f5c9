"""Every job with a SQL statement of it gives the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.oracle import compare
from tirage.plans import (forecast, forecast_sql, loads, loads_sql, norms, norms_sql, orders, orders_sql, sales,
                          sales_sql, stock, stock_sql)

PAIRS = []
for jobs, sqls in ((forecast, forecast_sql), (norms, norms_sql), (loads, loads_sql), (orders, orders_sql),
                   (sales, sales_sql), (stock, stock_sql)):
    for name in dir(sqls):
        if name.endswith("_SQL") and hasattr(jobs, "run_" + name[:-4].lower()):
            PAIRS.append((name[:-4].lower(), getattr(jobs, "run_" + name[:-4].lower()), getattr(sqls, name)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    problems = compare(job(spark, root), sql, root, rtol=1e-7, atol=1e-9)
    assert not problems, problems
