"""Writers, the incremental load and the streams: round trips, reruns and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.frames import frame, ts
from tests.oracle import duck, frames_differ
from tirage.config import ForecastParams
from tirage.plans import forecast as fc
from tirage.plans import forecast_sql, loads
from tirage.plans import norms as nm
from tirage.sinks import incremental as inc
from tirage.sinks import published as pub
from tirage.sources import Tables
from tirage.sources.schemas import OUTLET_SALES
from tirage.streaming import sales as ss


def _sales_rows():
    from decimal import Decimal as D
    base = [
        (1, 1, 10, 101, ts("2025-03-01"), D("5.00"), D("-5.00"), 10.0, 1, ts("2025-03-02 10:00")),
        (1, 1, 10, 101, ts("2025-03-01"), D("5.00"), D("-5.00"), 10.0, 1, ts("2025-03-02 10:00")),
        (1, 2, 10, 102, ts("2025-04-01"), D("3.00"), D("-1.00"), None, 1, ts("2025-04-03 08:00")),
        (None, 2, 10, 102, ts("2025-04-01"), D("3.00"), D("-1.00"), 12.0, 1, ts("2025-04-04 08:00")),
        (2, 3, 20, 201, None, D("1.00"), None, 7.0, 0, ts("2025-05-01 09:00")),
        (2, 3, 20, 202, ts("2025-03-20"), D("4.00"), D("-4.00"), 99999.99, 1, ts("2025-10-01 09:00")),
    ]
    return base


def test_incremental_load_keeps_every_row_once_across_reruns(spark, scratch):
    source = frame(spark, "outlet_sales", _sales_rows())
    store = inc.SalesStore(os.path.join(scratch, "store"))
    assert inc.load_batch(spark, source, store, dt.datetime(2025, 4, 3, 12)) is not None
    # The same cut-off again finds nothing new; a later one takes the rest.
    assert inc.load_batch(spark, source, store, dt.datetime(2025, 4, 3, 12)) is None
    assert inc.load_batch(spark, source, store) is not None
    curated = inc.read_curated(spark, store)
    rejects = inc.read_rejects(spark, store)
    assert curated.count() + rejects.count() == source.count()
    assert curated.exceptAll(source.filter(F.col("region_id").isNotNull() & F.col("supply_date").isNotNull())
                             ).count() == 0
    assert sorted(r.reason for r in rejects.collect()) == ["null_region_id", "null_supply_date"]


def test_incremental_load_rerun_after_a_stop_before_commit(spark, scratch):
    source = frame(spark, "outlet_sales", _sales_rows())
    store = inc.SalesStore(os.path.join(scratch, "store"))
    # A run that wrote its rows but stopped before its commit ...
    staged = inc.stage_batch(spark, source, store, dt.datetime(2025, 4, 3, 12))
    assert staged is not None and inc.read_curated(spark, store).count() == 0
    # ... is simply run again, and then the rest arrives.
    inc.load_batch(spark, source, store, dt.datetime(2025, 4, 3, 12))
    inc.load_batch(spark, source, store)
    curated = inc.read_curated(spark, store)
    assert curated.count() == 4
    assert curated.exceptAll(source.filter(F.col("region_id").isNotNull() & F.col("supply_date").isNotNull())
                             ).count() == 0


def test_publish_replaces_only_regions_written_and_reruns_cleanly(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    target = os.path.join(scratch, "forecast")
    full = fc.replenishment_forecast(t)
    table = pub.PublishedTable(target)
    pub.publish(full, table)
    region = fc.default_region(t)
    pub.publish(fc.replenishment_forecast(t, regions=[region]), table, [region])
    pub.publish(fc.replenishment_forecast(t, regions=[region]), table, [region])
    back = pub.read_published(spark, table, full.schema).select(*fc.FORECAST_COLUMNS).toPandas()
    assert not frames_differ(back, full.toPandas())


def _published(spark, table):
    return sorted(map(tuple, pub.read_published(spark, table, T.StructType.fromDDL("region_id long, name string")).collect()))


def test_publication_while_others_read(spark, scratch):
    def rows(*values):
        return spark.createDataFrame(values, "region_id long, name string")

    table = pub.PublishedTable(f"{scratch}/p")
    assert _published(spark, table) == []
    pub.publish(rows((1, "a"), (1, "b"), (2, "c")), table)
    begun = pub.read_published(spark, table, rows((0, "")).schema)
    # New rows are written but not committed, as after a stop.
    version = pub.stage_version(rows((1, "x")), table)
    assert _published(spark, table) == [(1, "a"), (1, "b"), (2, "c")]
    pub.commit_version(spark, table, version, [1])
    assert _published(spark, table) == [(1, "x"), (2, "c")]
    assert sorted(map(tuple, begun.collect())) == [(1, "a"), (1, "b"), (2, "c")]
    # Region 2 was computed again and has no rows any more; then all regions but one.
    pub.publish(rows((3, "d")).limit(0), table, [2])
    assert _published(spark, table) == [(1, "x")]
    pub.publish(rows((3, "d")), table)
    assert _published(spark, table) == [(3, "d")]


def test_jobs_go_on_from_their_folder(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    first = inc.run_incremental_sales_load(spark, root, f"{scratch}/store").count()
    loaded = inc.committed(spark, inc.SalesStore(f"{scratch}/store")).count()
    assert inc.run_incremental_sales_load(spark, root, f"{scratch}/store").count() == first > 0
    assert inc.committed(spark, inc.SalesStore(f"{scratch}/store")).count() == loaded
    prices = ss.run_streaming_title_price(spark, root, f"{scratch}/prices").toPandas()
    batches = len(os.listdir(f"{scratch}/prices/log"))
    assert not frames_differ(ss.run_streaming_title_price(spark, root, f"{scratch}/prices").toPandas(), prices)
    assert len(os.listdir(f"{scratch}/prices/log")) == batches
    assert not frames_differ(prices, duck(root).sql(forecast_sql.TITLE_PRICE_SQL).df())


def test_streaming_issue_sales_survives_a_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    sales = spark.read.schema(OUTLET_SALES).parquet(os.path.join(root, "outlet_sales.parquet"))
    landing = os.path.join(scratch, "landing")
    cut = sales.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    sales.filter(F.col("loaded_at") <= cut).write.parquet(os.path.join(landing, "part1"))
    base = os.path.join(scratch, "stream")
    path = os.path.join(landing, "*")

    def run():
        agg = ss.issue_sales_aggregate(ss.read_sales_stream(spark, path))
        ss.start_changelog(agg, f"{base}/log", f"{base}/checkpoint").awaitTermination()

    run()
    sales.filter(F.col("loaded_at") > cut).write.parquet(os.path.join(landing, "part2"))
    run()
    got = ss.current_issue_sales(spark, f"{base}/log").toPandas()
    want = duck(root).sql(forecast_sql.ISSUE_SALES_SQL).df()
    assert len(got) > 0
    assert not frames_differ(got, want)


def test_sales_quality_counts(spark, scratch):
    from tirage.operators.quality import sales_quality
    sales = frame(spark, "outlet_sales", _sales_rows())
    outlets = frame(spark, "post_offices", [(1, "A", 0, None), (2, "B", 0, None)])
    titles = frame(spark, "publications", [(10, "T")])
    issues = frame(spark, "issues", [(101, 10, None, 1.0, 1), (102, 10, None, 1.0, 1)])
    got = {r.check_name: r.n_rows for r in sales_quality(sales, outlets, titles, issues).collect()}
    assert got == {"null_key": 2, "unknown_outlet": 2, "unknown_title": 2, "unknown_issue": 2,
                   "repeated_row": 1, "not_final": 1, "null_measure": 1}


def test_streaming_workload_report_with_late_and_early_arrivals(spark, data_dir, scratch):
    from tirage.plans import norms as nm
    from tirage.sources.schemas import SCHEMAS
    from tirage.streaming import norms as sn

    root = os.path.join(data_dir, "sf0.01")
    landing = os.path.join(scratch, "landing")
    frames = {n: spark.read.schema(SCHEMAS[n]).parquet(os.path.join(root, f"{n}.parquet")) for n in sn.STREAMED}
    split = {n: (df.filter(F.pmod(F.col("id"), F.lit(3)) != 0), df.filter(F.pmod(F.col("id"), F.lit(3)) == 0))
             for n, df in frames.items()}
    # First arrival: two thirds of the sacks and receipts, but only a third of the dispatches,
    # so many sacks arrive before their dispatch and many lines before their receipts.
    split["sacks"][0].write.parquet(os.path.join(landing, "sacks", "a"))
    split["receipts"][0].write.parquet(os.path.join(landing, "receipts", "a"))
    split["dispatches"][1].write.parquet(os.path.join(landing, "dispatches", "a"))
    base = os.path.join(scratch, "stream")
    for query in sn.workload_stream(spark, root, base, landing=landing):
        query.awaitTermination()
    split["sacks"][1].write.parquet(os.path.join(landing, "sacks", "b"))
    split["receipts"][1].write.parquet(os.path.join(landing, "receipts", "b"))
    split["dispatches"][0].write.parquet(os.path.join(landing, "dispatches", "b"))
    for query in sn.workload_stream(spark, root, base, landing=landing):
        query.awaitTermination()
    got = sn.current_report(spark, root, base).toPandas()
    want = nm.build_norms(Tables(spark, root)).report().toPandas()
    assert len(got) > 0
    assert not frames_differ(got, want)


def test_forecast_view_is_readable_from_another_session(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    loads.publish_forecast_view(fc.replenishment_forecast(t), "forecast_for_readers")
    other = spark.newSession()
    back = other.table("global_temp.forecast_for_readers").toPandas()
    assert len(back) > 0
    assert not frames_differ(back, fc.replenishment_forecast(t).toPandas())


def test_jobs_write_what_they_set_aside(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    fc.run_replenishment_forecast(spark, root, f"{scratch}/f")
    nm.run_workload_norms(spark, root, f"{scratch}/n")
    lines = loads.run_sack_lines_flatten(spark, root, f"{scratch}/s")
    for name, expected in {
        "f/quarantine": fc.run_forecast_quarantine(spark, root),
        "f/unknown": fc.run_forecast_unknown_references(spark, root),
        "n/unknown_lines": nm.run_unknown_sack_lines(spark, root),
    }.items():
        assert spark.read.parquet(f"{scratch}/{name}").count() == expected.count() > 0
    known = {r.id for r in spark.read.parquet(f"{root}/dispatches.parquet").select("id").collect()}
    unknown = spark.read.parquet(f"{scratch}/s/unknown_dispatch").count()
    assert unknown == sum(r.dispatch_id not in known for r in lines.select("dispatch_id").collect()) > 0


def test_small_region_ids_are_read_back_as_long(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "region_id long, name string")
    loads.write_partitioned(table, f"{scratch}/p", ["region_id"])
    back = loads.read_back(spark, f"{scratch}/p", table.schema)
    assert back.schema == table.schema and sorted(map(tuple, back.collect())) == [(1, "a"), (2, "b")]
