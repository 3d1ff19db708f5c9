"""Declared schemas of the input tables.

Reading with a declared schema means a file with a drifted layout fails at
the scan instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OUTLET_SALES = _struct(
    ("region_id", _L), ("outlet_id", _L), ("title_id", _L), ("issue_id", _L),
    ("supply_date", _TS), ("received", _MONEY), ("sold", _MONEY),
    ("retail_price", _D), ("ready", _I), ("loaded_at", _TS),
)

POST_OFFICES = _struct(("id", _L), ("name", _S), ("lock", _I), ("max_titles", _I))

PUBLICATIONS = _struct(("id", _L), ("short", _S))

ISSUES = _struct(
    ("id", _L), ("title_id", _L), ("main_id", _L), ("weight_grams", _D), ("pack_size", _I),
)

CONTRACT_DELIVERIES = _struct(
    ("contract_id", _L), ("retail", _I), ("appendix_id", _L), ("position_id", _L),
    ("issue_id", _L), ("supply_date", _TS),
)

RECEIPT_LINE = _struct(("issue_id", _L), ("qty_in", _I), ("qty_err", _I), ("weight_grams", _D))

RECEIPTS = _struct(
    ("id", _L), ("retail", _I), ("invoice_date", _TS), ("type_id", _I),
    ("lines", T.ArrayType(RECEIPT_LINE, True)),
)

DISPATCHES = _struct(
    ("id", _L), ("manifest_id", _L), ("manifest_channel_id", _L),
    ("manifest_channel_type_id", _I), ("channel_id", _L), ("channel_type_id", _I),
    ("point_id", _L), ("trip_id", _L), ("trip_name", _S), ("number", _S),
    ("sent_at", _TS), ("retail", _I),
)

SACK_LINE = _struct(("issue_id", _L), ("qty", _I))
CHECK_LINE = _struct(("line_id", _L), ("issue_id", _L), ("qty", _I))
CHECK = _struct(("check_id", _L), ("checked_at", _TS), ("lines", T.ArrayType(CHECK_LINE, True)))

SACKS = _struct(
    ("id", _L), ("dispatch_id", _L), ("contents", T.ArrayType(SACK_LINE, True)),
    ("checks", T.ArrayType(CHECK, True)),
)

SEND_POINTS = _struct(("id", _L), ("name", _S), ("route_id", _L), ("org_id", _L))

ROUTES = _struct(
    ("id", _L), ("name", _S), ("wagon", _S), ("unload_air_id", _L), ("unload_station_id", _L),
)

FORM_LINKS = _struct(("channel_type_id", _I), ("form_id", _I))

SORT_LINKS = _struct(("org_id", _L), ("sort_type_id", _I), ("last_date", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "outlet_sales": OUTLET_SALES,
    "post_offices": POST_OFFICES,
    "publications": PUBLICATIONS,
    "issues": ISSUES,
    "contract_deliveries": CONTRACT_DELIVERIES,
    "receipts": RECEIPTS,
    "dispatches": DISPATCHES,
    "sacks": SACKS,
    "send_points": SEND_POINTS,
    "routes": ROUTES,
    "form_links": FORM_LINKS,
    "sort_links": SORT_LINKS,
}
