"""The workload norms stated a second time, as plain SQL for DuckDB.

Each constant is a complete query over the input tables registered as views
under their own names, with the standing parameters: ``beg`` 2025-03-01,
``end`` 2025-04-01, ``as_of`` 2026-01-01, ``min_weight`` 50, ``limit`` 1000.
The Spark jobs are tested against these statements.
"""

BEG = "TIMESTAMP '2025-03-01 00:00:00'"
END = "TIMESTAMP '2025-04-01 00:00:00'"
AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"


def _has_ve(col: str) -> str:
    return f"({col} LIKE '%В%' OR {col} LIKE '%в%')"


def _base(dedupe: bool) -> str:
    item_group = "rl.retail, COALESCE(i.main_id, rl.issue_id)" if dedupe else \
        "rl.retail, RTRIM(pu.short), COALESCE(i.main_id, rl.issue_id)"
    item_short = "CAST(NULL AS VARCHAR)" if dedupe else "RTRIM(pu.short)"
    links = "(SELECT DISTINCT channel_type_id, form_id FROM form_links)" if dedupe else "form_links"
    checks = ("(SELECT sack_id, issue_id, CAST(SUM(qty) AS INTEGER) AS qty FROM pwc GROUP BY sack_id, issue_id)"
              if dedupe else "pwc")
    return f"""
WITH disp AS (
  SELECT * FROM dispatches WHERE sent_at >= {BEG} AND sent_at <= {END}
),
rl AS (
  SELECT id AS receipt_id, retail, invoice_date, type_id, UNNEST(lines) AS l FROM receipts
),
rlx AS (
  SELECT receipt_id, retail, invoice_date, type_id, l['issue_id'] AS issue_id, l['qty_in'] AS qty_in,
         l['qty_err'] AS qty_err, l['weight_grams'] AS weight_grams
  FROM rl
),
ai AS (
  SELECT rl.retail AS retail, {item_short} AS short, COALESCE(i.main_id, rl.issue_id) AS item_id,
         CAST(SUM(rl.qty_in) + SUM(rl.qty_err) AS BIGINT) AS qty, MIN(rl.weight_grams) AS weight
  FROM rlx rl JOIN issues i ON i.id = rl.issue_id JOIN publications pu ON pu.id = i.title_id
  WHERE rl.invoice_date >= {BEG} - INTERVAL 180 DAY AND rl.invoice_date < {END}
    AND rl.type_id IN (1, 2, 3, 5, 6, 9, 10, 16, 100) AND pu.id NOT IN (706, 59563)
  GROUP BY {item_group}
  HAVING MAX(rl.invoice_date) >= {BEG} AND SUM(rl.qty_in) + SUM(rl.qty_err) > 0
),
ci AS (
  SELECT *, CASE WHEN qty >= 1000 THEN 1 ELSE 0 END AS large_run,
            CASE WHEN weight <= 50 THEN 1 ELSE 0 END AS flyer
  FROM ai
),
sl AS (
  SELECT id AS sack_id, dispatch_id, len(contents) AS n, UNNEST(contents) AS c,
         UNNEST(generate_series(1, len(contents))) AS line_no
  FROM sacks
),
psl AS (
  SELECT sl.sack_id, CAST(sl.line_no AS INTEGER) AS line_no, sl.dispatch_id, sl.n,
         sl.c['issue_id'] AS issue_id, sl.c['qty'] AS qty
  FROM sl JOIN disp d ON d.id = sl.dispatch_id
),
ms AS (
  SELECT d.manifest_id, CAST(1.0 AS DOUBLE) / COUNT(*) AS share
  FROM psl JOIN disp d ON d.id = psl.dispatch_id GROUP BY d.manifest_id
),
ds AS (
  SELECT dispatch_id, CAST(1.0 AS DOUBLE) / COUNT(*) AS dispatch_share FROM psl GROUP BY dispatch_id
),
rt AS (
  SELECT d.id AS dispatch_id, d.manifest_id, d.manifest_channel_type_id AS channel_type_id, d.trip_id,
         d.point_id, r.id AS route_id, r.name AS route_name,
         COALESCE(RTRIM(u.name), 'ПВ ' || lpad(RTRIM(r.wagon), 3, '0')) AS unload_name
  FROM disp d
  JOIN send_points sp ON sp.id = d.point_id
  JOIN routes r ON r.id = sp.route_id
  LEFT JOIN routes u
    ON u.id = CASE WHEN d.manifest_channel_type_id = 1 THEN r.unload_air_id ELSE r.unload_station_id END
),
f AS (
  SELECT rt.*, fl.form_id FROM rt JOIN {links} fl ON fl.channel_type_id = rt.channel_type_id
),
p5 AS (
  SELECT manifest_id, CAST(CEIL(COUNT(DISTINCT trip_id) / 14.0) AS BIGINT) AS pages
  FROM f WHERE form_id = 5 GROUP BY manifest_id
),
p1 AS (
  SELECT manifest_id, CAST(CEIL(COUNT(DISTINCT trip_id) / 14.0) AS BIGINT) AS pages
  FROM f WHERE form_id = 1 GROUP BY manifest_id
),
p4 AS (
  SELECT manifest_id, CAST(SUM(pg) AS BIGINT) AS pages FROM (
    SELECT manifest_id, trip_id, CEIL(COUNT(DISTINCT unload_name) / 32.0) AS pg
    FROM f WHERE form_id = 4 GROUP BY manifest_id, trip_id) x
  GROUP BY manifest_id
),
p3 AS (
  SELECT manifest_id, CAST(SUM(pg) AS BIGINT) AS pages FROM (
    SELECT manifest_id, trip_id, unload_name, CEIL(COUNT(DISTINCT route_id) / 34.0) AS pg
    FROM f WHERE form_id = 3 GROUP BY manifest_id, trip_id, unload_name) x
  GROUP BY manifest_id
),
p2 AS (
  SELECT manifest_id, CAST(SUM(pg) AS BIGINT) AS pages FROM (
    SELECT manifest_id, trip_id, 1 + CEIL(GREATEST(COUNT(route_name) - 32, 0) / 40.0) AS pg
    FROM f WHERE form_id = 2 GROUP BY manifest_id, trip_id) x
  GROUP BY manifest_id
),
p7 AS (
  SELECT manifest_id, CAST(1 + CEIL(GREATEST(COUNT(*) - 32, 0) / 40.0) AS BIGINT) AS pages
  FROM f WHERE form_id = 7 GROUP BY manifest_id
),
mp AS (
  SELECT m.manifest_id,
         COALESCE(p5.pages, 0) AS trip_appendix, COALESCE(p1.pages, 0) AS general,
         COALESCE(p4.pages, 0) AS station_list, COALESCE(p3.pages, 0) AS route_list,
         COALESCE(p2.pages, 0) AS trip_manifest, COALESCE(p7.pages, 0) AS register
  FROM (SELECT manifest_id FROM p5 UNION SELECT manifest_id FROM p1 UNION SELECT manifest_id FROM p4
        UNION SELECT manifest_id FROM p3 UNION SELECT manifest_id FROM p2 UNION SELECT manifest_id FROM p7) m
  LEFT JOIN p5 ON p5.manifest_id IS NOT DISTINCT FROM m.manifest_id LEFT JOIN p1 ON p1.manifest_id IS NOT DISTINCT FROM m.manifest_id
  LEFT JOIN p4 ON p4.manifest_id IS NOT DISTINCT FROM m.manifest_id LEFT JOIN p3 ON p3.manifest_id IS NOT DISTINCT FROM m.manifest_id
  LEFT JOIN p2 ON p2.manifest_id IS NOT DISTINCT FROM m.manifest_id LEFT JOIN p7 ON p7.manifest_id IS NOT DISTINCT FROM m.manifest_id
),
mpt AS (
  SELECT *, CAST(trip_appendix + general + station_list + route_list + trip_manifest + register AS BIGINT)
            AS total_pages
  FROM mp
),
cl AS (
  SELECT id AS sack_id, UNNEST(checks) AS ch FROM sacks
),
wc AS (
  SELECT sack_id, ch['check_id'] AS check_id, ch['checked_at'] AS checked_at, UNNEST(ch['lines']) AS l FROM cl
),
pwc AS (
  SELECT sack_id, check_id, l['line_id'] AS line_id, l['issue_id'] AS issue_id, l['qty'] AS qty
  FROM wc WHERE checked_at >= {BEG} AND checked_at < {END}
),
rst AS (
  SELECT d.id AS dispatch_id,
         (SELECT sl.sort_type_id FROM sort_links sl JOIN send_points sp ON sp.org_id = sl.org_id
          WHERE sp.id = d.point_id AND COALESCE(sl.last_date, {AS_OF}) > d.sent_at
          ORDER BY COALESCE(sl.last_date, {AS_OF}), sl.sort_type_id NULLS LAST LIMIT 1) AS sort_type_id
  FROM disp d
  WHERE d.retail = 1 AND d.number IS NOT NULL AND NOT {_has_ve('d.number')}
),
lines AS (
  SELECT psl.sack_id, psl.line_no, psl.dispatch_id, d.manifest_id, psl.issue_id, d.retail, d.number,
         ci.short, ci.large_run, ci.flyer,
         CASE WHEN d.retail = 1 THEN 'МАП роз'
              WHEN d.retail = 0 AND ci.flyer = 1 THEN 'МАП под лист'
              WHEN d.retail = 0 AND ci.large_run = 1 THEN 'МАП под кр тир'
              WHEN d.retail = 0 THEN 'МАП под общ' END AS product,
         CASE WHEN lower(d.number) LIKE '%/l%' THEN 'линия' ELSE 'ручная' END AS sort,
         CASE WHEN d.number IS NULL THEN NULL
              WHEN strpos(d.number, '/') = 0 THEN 'Нет'
              ELSE substr(d.number, strpos(d.number, '/'), 10) END AS doc_type,
         CASE WHEN d.channel_type_id IN (6, 10, 15) THEN 'self' ELSE 'notself' END AS pickup,
         rst.sort_type_id AS rettype, ms.share AS manifest_share, ds.dispatch_share,
         CAST(1.0 AS DOUBLE) / psl.n AS sack_share,
         COALESCE(mpt.total_pages, 0) AS total_pages,
         COALESCE(mpt.trip_appendix, 0) AS trip_appendix, COALESCE(mpt.general, 0) AS general,
         COALESCE(mpt.station_list, 0) AS station_list, COALESCE(mpt.route_list, 0) AS route_list,
         COALESCE(mpt.trip_manifest, 0) AS trip_manifest, COALESCE(mpt.register, 0) AS register,
         i.weight_grams, psl.qty,
         CAST(0.0025 AS DOUBLE) * psl.qty * i.weight_grams / 1000.0 AS sleeve,
         psl.qty * i.weight_grams / 1000.0 AS line_kg,
         CASE WHEN i.pack_size <> 0 AND FLOOR(CAST(psl.qty AS DOUBLE) / i.pack_size) > 0 THEN 1 ELSE 0 END
           AS pickpk,
         CASE WHEN i.pack_size IS NULL OR i.pack_size = 0 THEN 0
              ELSE CAST(FLOOR(CAST(psl.qty AS DOUBLE) / i.pack_size) AS BIGINT) END AS pkinpick,
         CASE WHEN i.pack_size <> 0 AND psl.qty % i.pack_size > 0 THEN 1 ELSE 0 END AS pickex,
         CASE WHEN i.pack_size IS NULL OR i.pack_size = 0 THEN 0
              ELSE CAST(psl.qty % i.pack_size AS BIGINT) END AS exinpick,
         CASE WHEN i.pack_size IS NULL OR i.pack_size = 0 THEN 0.0
              ELSE CAST(psl.qty AS DOUBLE) / i.pack_size END AS pack4comis
  FROM psl
  JOIN disp d ON d.id = psl.dispatch_id
  JOIN issues i ON i.id = psl.issue_id
  JOIN ci ON ci.retail = d.retail AND ci.item_id = COALESCE(i.main_id, i.id)
  LEFT JOIN ms ON ms.manifest_id = d.manifest_id
  LEFT JOIN ds ON ds.dispatch_id = psl.dispatch_id
  LEFT JOIN mpt ON mpt.manifest_id = d.manifest_id
  LEFT JOIN rst ON rst.dispatch_id = d.id
),
facts AS (
  SELECT lines.*, ck.qty AS checked_qty
  FROM lines LEFT JOIN {checks} ck ON ck.sack_id = lines.sack_id AND ck.issue_id = lines.issue_id
),
kept AS (
  SELECT *, rettype AS raw_rettype FROM facts WHERE doc_type IS NOT NULL AND NOT {_has_ve('doc_type')}
)
"""


NORMS_BASE = _base(dedupe=False)
NORMS_DEDUPE_BASE = _base(dedupe=True)

_MEASURES = """
       SUM(manifest_share) AS f16_totcnt, CAST(SUM(checked_qty) AS BIGINT) AS checked_totcnt,
       SUM(dispatch_share) AS inv_totcnt, SUM(sack_share) AS sack_totcnt,
       CAST(SUM(pickpk) AS BIGINT) AS pickpk_totcnt, CAST(SUM(pkinpick) AS BIGINT) AS pkinpick_totcnt,
       CAST(SUM(pickex) AS BIGINT) AS pickex_totcnt, CAST(SUM(exinpick) AS BIGINT) AS exinpick_totcnt,
       SUM(pack4comis) AS pack4comis_totcnt, SUM(0.001 * weight_grams * qty) AS out_wt,
       0.0175 * SUM(sack_share) + SUM(sleeve) AS sleeve_kg,
       SUM(total_pages * manifest_share) AS f16_paper, COUNT(DISTINCT issue_id) AS itemcnt
"""


def _report(base: str, extra: tuple[str, ...] = ()) -> str:
    cols = "".join(f", {c}" for c in extra)
    return base + f"""
SELECT CAST(COALESCE(raw_rettype, 0) AS INTEGER) AS rettype, product, sort{cols},{_MEASURES}
FROM kept GROUP BY raw_rettype, product, sort{cols}
"""


ACTIVE_ITEMS_SQL = NORMS_BASE + "SELECT retail, short, item_id, qty, weight FROM ai"
CLASSIFY_ITEMS_SQL = NORMS_BASE + "SELECT retail, short, item_id, qty, weight, large_run, flyer FROM ci"
MANIFEST_SHARES_SQL = NORMS_BASE + "SELECT manifest_id, share FROM ms"
SHIPMENT_ROUTING_SQL = NORMS_BASE + (
    "SELECT dispatch_id, manifest_id, channel_type_id, trip_id, point_id, route_id, route_name, unload_name FROM rt")
TRIP_APPENDIX_PAGES_SQL = NORMS_BASE + "SELECT manifest_id, pages FROM p5"
GENERAL_MANIFEST_PAGES_SQL = NORMS_BASE + "SELECT manifest_id, pages FROM p1"
STATION_LIST_PAGES_SQL = NORMS_BASE + "SELECT manifest_id, pages FROM p4"
ROUTE_LIST_PAGES_SQL = NORMS_BASE + "SELECT manifest_id, pages FROM p3"
TRIP_MANIFEST_PAGES_SQL = NORMS_BASE + "SELECT manifest_id, pages FROM p2"
REGISTER_PAGES_SQL = NORMS_BASE + "SELECT manifest_id, pages FROM p7"
MANIFEST_PAPERWORK_SQL = NORMS_BASE + (
    "SELECT manifest_id, trip_appendix, general, station_list, route_list, trip_manifest, register, total_pages "
    "FROM mpt")
PERIOD_WEIGHT_CHECKS_SQL = NORMS_BASE + "SELECT sack_id, check_id, line_id, issue_id, qty FROM pwc"
RETAIL_SORT_TYPE_SQL = NORMS_BASE + "SELECT dispatch_id, sort_type_id FROM rst"
CLASSIFY_PRODUCT_SQL = NORMS_BASE + "SELECT sack_id, line_no, short, product FROM lines"
CLASSIFY_SHIPMENT_SQL = """
SELECT id AS dispatch_id,
       CASE WHEN lower(number) LIKE '%/l%' THEN 'линия' ELSE 'ручная' END AS sort,
       CASE WHEN number IS NULL THEN NULL WHEN strpos(number, '/') = 0 THEN 'Нет'
            ELSE substr(number, strpos(number, '/'), 10) END AS doc_type
FROM dispatches WHERE sent_at >= TIMESTAMP '2025-03-01' AND sent_at <= TIMESTAMP '2025-04-01'
"""
SELF_PICKUP_SQL = """
SELECT id AS dispatch_id, CASE WHEN channel_type_id IN (6, 10, 15) THEN 'self' ELSE 'notself' END AS pickup
FROM dispatches WHERE sent_at >= TIMESTAMP '2025-03-01' AND sent_at <= TIMESTAMP '2025-04-01'
"""
ALLOCATION_SHARES_SQL = NORMS_BASE + """
SELECT psl.sack_id, psl.line_no, psl.dispatch_id, ds.dispatch_share, CAST(1.0 AS DOUBLE) / psl.n AS sack_share
FROM psl JOIN ds ON ds.dispatch_id = psl.dispatch_id
"""
LINE_WEIGHTS_SQL = NORMS_BASE + """
SELECT psl.sack_id, psl.line_no, i.weight_grams, psl.qty * i.weight_grams / 1000.0 AS line_kg,
       CAST(0.0025 AS DOUBLE) * psl.qty * i.weight_grams / 1000.0 AS sleeve
FROM psl JOIN issues i ON i.id = psl.issue_id
"""
PICK_BREAKDOWN_SQL = NORMS_BASE + """
SELECT psl.sack_id, psl.line_no,
       CASE WHEN i.pack_size <> 0 AND FLOOR(CAST(psl.qty AS DOUBLE) / i.pack_size) > 0 THEN 1 ELSE 0 END AS pickpk,
       CASE WHEN i.pack_size IS NULL OR i.pack_size = 0 THEN 0
            ELSE CAST(FLOOR(CAST(psl.qty AS DOUBLE) / i.pack_size) AS BIGINT) END AS pkinpick,
       CASE WHEN i.pack_size <> 0 AND psl.qty % i.pack_size > 0 THEN 1 ELSE 0 END AS pickex,
       CASE WHEN i.pack_size IS NULL OR i.pack_size = 0 THEN 0
            ELSE CAST(psl.qty % i.pack_size AS BIGINT) END AS exinpick,
       CASE WHEN i.pack_size IS NULL OR i.pack_size = 0 THEN 0.0
            ELSE CAST(psl.qty AS DOUBLE) / i.pack_size END AS pack4comis
FROM psl JOIN issues i ON i.id = psl.issue_id
"""
DISPATCH_FACTS_SQL = NORMS_BASE + """
SELECT sack_id, line_no, dispatch_id, manifest_id, issue_id, retail, large_run, flyer, product, sort, doc_type,
       pickup, rettype, manifest_share, dispatch_share, sack_share, total_pages, weight_grams, qty, sleeve,
       line_kg, pickpk, pkinpick, pickex, exinpick, pack4comis, checked_qty
FROM facts
"""
WORKLOAD_SUMMARY_SQL = _report(NORMS_BASE)
WORKLOAD_NORMS_SQL = WORKLOAD_SUMMARY_SQL
WORKLOAD_NORMS_DEDUPE_SQL = _report(NORMS_DEDUPE_BASE)
WORKLOAD_BY_DOCUMENT_SQL = _report(NORMS_BASE, ("doc_type", "pickup"))
WORKLOAD_BY_DISPATCH_SQL = _report(NORMS_BASE, ("doc_type", "pickup", "dispatch_id", "number"))
PAPER_BY_FORM_SQL = NORMS_BASE + """
SELECT CAST(COALESCE(raw_rettype, 0) AS INTEGER) AS rettype, product, sort,
       SUM(trip_appendix * manifest_share) AS trip_appendix, SUM(general * manifest_share) AS general,
       SUM(station_list * manifest_share) AS station_list, SUM(route_list * manifest_share) AS route_list,
       SUM(trip_manifest * manifest_share) AS trip_manifest, SUM(register * manifest_share) AS register
FROM kept GROUP BY raw_rettype, product, sort
"""

UNKNOWN_SACK_LINES_SQL = """
WITH sl AS (
  SELECT id AS sack_id, dispatch_id, UNNEST(contents) AS c, UNNEST(generate_series(1, len(contents))) AS line_no
  FROM sacks
)
SELECT sl.sack_id, CAST(sl.line_no AS INTEGER) AS line_no, sl.dispatch_id, sl.c['issue_id'] AS issue_id,
       sl.c['qty'] AS qty,
       CASE WHEN d.id IS NULL AND i.id IS NULL THEN 'unknown_dispatch_and_issue'
            WHEN d.id IS NULL THEN 'unknown_dispatch' ELSE 'unknown_issue' END AS reason
FROM sl LEFT JOIN dispatches d ON d.id = sl.dispatch_id LEFT JOIN issues i ON i.id = sl.c['issue_id']
WHERE d.id IS NULL OR i.id IS NULL
"""
