"""Paper forms printed per manifest.

A manifest's dispatches need the forms linked to the manifest's channel type.
Six forms are counted:

======  ==============  ===================================================
form    column          pages
======  ==============  ===================================================
5       trip_appendix   one page per 14 distinct trips
1       general         one page per 14 distinct trips
4       station_list    per trip, one page per 32 distinct unload stations
3       route_list      per trip and station, one page per 34 routes
2       trip_manifest   per trip, 32 named routes on page one, 40 on the next
7       register        32 dispatches on page one, 40 on each next page
======  ==============  ===================================================

All six are computed in one pass: the routing rows are joined once to the
form links and reduced level by level (route, station, trip, manifest), each
level a plain grouped aggregate over the previous, smaller one. A repeated
form link counts the rows again, as the link table says; ``dedupe`` counts
each link once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirage.functions.columns import pages, pages_per

# Form ids and their column names, in report order.
FORMS = (
    (5, "trip_appendix"),
    (1, "general"),
    (4, "station_list"),
    (3, "route_list"),
    (2, "trip_manifest"),
    (7, "register"),
)
FORM_COLUMNS = tuple(name for _, name in FORMS)
TRIPS_PER_PAGE = 14
STATIONS_PER_PAGE = 32
ROUTES_PER_PAGE = 34
FIRST_PAGE_ENTRIES = 32
NEXT_PAGE_ENTRIES = 40


def form_pages(routing: DataFrame, form_links: DataFrame, keys=(), dedupe: bool = False) -> DataFrame:
    """Pages of every counted form per manifest: ``(keys, form_id, manifest_id, pages)``."""
    links = form_links.filter(F.col("form_id").isin([f for f, _ in FORMS])).select(
        F.col("channel_type_id").alias("_ct"), "form_id")
    if dedupe:
        links = links.distinct()
    rows = routing.join(links, routing["channel_type_id"] == links["_ct"]).drop("_ct")
    k = [*keys, "form_id", "manifest_id"]
    per_route = rows.groupBy(*k, "trip_id", "unload_name", "route_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("route_name").alias("n_named"))
    per_station = per_route.groupBy(*k, "trip_id", "unload_name").agg(
        F.count("route_id").alias("n_routes"), F.sum("n_rows").alias("n_rows"), F.sum("n_named").alias("n_named"))
    per_trip = per_station.groupBy(*k, "trip_id").agg(
        F.count("unload_name").alias("n_stations"),
        F.sum(pages_per("n_routes", ROUTES_PER_PAGE)).alias("route_pages"),
        F.sum("n_named").alias("n_named"), F.sum("n_rows").alias("n_rows"))
    per_manifest = per_trip.groupBy(*k).agg(
        F.count("trip_id").alias("n_trips"),
        F.sum(pages_per("n_stations", STATIONS_PER_PAGE)).alias("station_pages"),
        F.sum("route_pages").alias("route_pages"),
        F.sum(pages("n_named", FIRST_PAGE_ENTRIES, NEXT_PAGE_ENTRIES)).alias("trip_manifest_pages"),
        F.sum("n_rows").alias("n_rows"))
    form = F.col("form_id")
    value = (F.when(form.isin(5, 1), pages_per("n_trips", TRIPS_PER_PAGE))
             .when(form == 4, F.col("station_pages"))
             .when(form == 3, F.col("route_pages"))
             .when(form == 2, F.col("trip_manifest_pages"))
             .when(form == 7, pages("n_rows", FIRST_PAGE_ENTRIES, NEXT_PAGE_ENTRIES)))
    return per_manifest.select(*k, value.cast("bigint").alias("pages"))


def one_form(pages_df: DataFrame, form_id: int, keys=()) -> DataFrame:
    """Pages of one form per manifest, for manifests that need it."""
    return pages_df.filter(F.col("form_id") == form_id).select(*keys, "manifest_id", "pages")


def manifest_paperwork(pages_df: DataFrame, keys=()) -> DataFrame:
    """The six page counts side by side per manifest (0 where a form is absent) and their total."""
    cols = [F.coalesce(F.sum(F.when(F.col("form_id") == f, F.col("pages"))), F.lit(0)).cast("bigint").alias(name)
            for f, name in FORMS]
    wide = pages_df.groupBy(*keys, "manifest_id").agg(*cols)
    total = sum((F.col(name) for name in FORM_COLUMNS), F.lit(0))
    return wide.withColumn("total_pages", total.cast("bigint"))
