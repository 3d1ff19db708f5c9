"""The stock jobs stated as plain SQL for DuckDB, over the tables as views."""

GOODS = "type_id IN (1, 2, 3, 5, 6, 9, 10, 16, 100)"

ISSUE_STOCK_BALANCE_SQL = f"""
WITH entries AS (
  SELECT retail, l['issue_id'] AS issue_id, COALESCE(l['qty_in'], 0) + COALESCE(l['qty_err'], 0) AS received,
         0 AS dispatched, CAST(0 AS DECIMAL(18,2)) AS at_outlets, CAST(0 AS DECIMAL(18,2)) AS sold
  FROM (SELECT retail, UNNEST(lines) AS l FROM receipts WHERE {GOODS})
  UNION ALL
  SELECT d.retail, c['issue_id'], 0, COALESCE(c['qty'], 0), 0, 0
  FROM (SELECT dispatch_id, UNNEST(contents) AS c FROM sacks) s LEFT JOIN dispatches d ON d.id = s.dispatch_id
  UNION ALL
  SELECT 1, issue_id, 0, 0, COALESCE(received, 0), -COALESCE(sold, 0) FROM outlet_sales WHERE ready = 1
)
SELECT e.retail, COALESCE(i.main_id, e.issue_id) AS item_id, CAST(SUM(received) AS BIGINT) AS received,
       CAST(SUM(dispatched) AS BIGINT) AS dispatched, CAST(SUM(received) - SUM(dispatched) AS BIGINT) AS balance,
       CAST(SUM(at_outlets) AS DECIMAL(38,2)) AS at_outlets, CAST(SUM(sold) AS DECIMAL(38,2)) AS sold
FROM entries e LEFT JOIN issues i ON i.id = e.issue_id
WHERE e.issue_id IS NOT NULL GROUP BY 1, 2
"""

SUPPLY_PUNCTUALITY_SQL = f"""
WITH due AS (
  SELECT contract_id, issue_id, CAST(MIN(supply_date) AS DATE) AS due FROM contract_deliveries
  WHERE issue_id IS NOT NULL AND supply_date < TIMESTAMP '2026-01-01' GROUP BY 1, 2
),
arrived AS (
  SELECT l['issue_id'] AS issue_id, CAST(MIN(invoice_date) AS DATE) AS arrived
  FROM (SELECT invoice_date, UNNEST(lines) AS l FROM receipts
        WHERE {GOODS} AND invoice_date < TIMESTAMP '2026-01-01') GROUP BY 1
)
SELECT contract_id, COUNT(*) AS n_issues, COUNT(*) FILTER (arrived IS NULL) AS n_missing,
       COUNT(*) FILTER (arrived > due) AS n_late, CAST(AVG(arrived - due) AS DOUBLE) AS mean_delay
FROM due LEFT JOIN arrived USING (issue_id) GROUP BY contract_id
"""

WEIGHT_CHECK_DISCREPANCIES_SQL = """
WITH opened AS (SELECT id AS sack_id, UNNEST(checks) AS ch FROM sacks),
checked AS (
  SELECT sack_id, check_id, l['issue_id'] AS issue_id, COALESCE(SUM(l['qty']), 0) AS checked_qty
  FROM (SELECT sack_id, ch['check_id'] AS check_id, UNNEST(ch['lines']) AS l FROM opened)
  WHERE l['issue_id'] IS NOT NULL GROUP BY 1, 2, 3
),
packed AS (
  SELECT sack_id, c['issue_id'] AS issue_id, COALESCE(SUM(c['qty']), 0) AS packed_qty
  FROM (SELECT id AS sack_id, UNNEST(contents) AS c FROM sacks) GROUP BY 1, 2
)
SELECT c.sack_id, c.check_id, c.issue_id, CAST(c.checked_qty AS BIGINT) AS checked_qty,
       CAST(COALESCE(p.packed_qty, 0) AS BIGINT) AS packed_qty,
       CAST(c.checked_qty - COALESCE(p.packed_qty, 0) AS BIGINT) AS difference,
       (c.checked_qty - COALESCE(p.packed_qty, 0)) * i.weight_grams / 1000 AS difference_kg
FROM checked c LEFT JOIN packed p ON p.sack_id = c.sack_id AND p.issue_id = c.issue_id
LEFT JOIN issues i ON i.id = c.issue_id
WHERE c.checked_qty <> COALESCE(p.packed_qty, 0)
"""

TRIP_LOADS_SQL = """
WITH d AS (
  SELECT * FROM dispatches WHERE sent_at >= TIMESTAMP '2025-03-01' AND sent_at <= TIMESTAMP '2025-04-01'
),
unload AS (
  SELECT d.id AS dispatch_id, COALESCE(RTRIM(n.name), 'ПВ ' || lpad(RTRIM(r.wagon), 3, '0')) AS unload_name
  FROM d JOIN send_points p ON p.id = d.point_id JOIN routes r ON r.id = p.route_id
  LEFT JOIN routes n ON n.id = CASE WHEN d.manifest_channel_type_id = 1 THEN r.unload_air_id ELSE r.unload_station_id END
),
lines AS (
  SELECT s.dispatch_id, SUM(c['qty']) AS copies, SUM(c['qty'] * i.weight_grams / 1000) AS copies_kg,
         SUM(c['qty']) FILTER (i.weight_grams IS NULL OR i.weight_grams = 0) AS unweighed
  FROM (SELECT dispatch_id, UNNEST(contents) AS c FROM sacks) s LEFT JOIN issues i ON i.id = c['issue_id'] GROUP BY 1
),
bags AS (SELECT dispatch_id, COUNT(*) AS n_sacks FROM sacks GROUP BY 1)
SELECT CAST(d.sent_at AS DATE) AS day, d.trip_id, u.unload_name, COUNT(*) AS n_dispatches,
       CAST(COALESCE(SUM(b.n_sacks), 0) AS BIGINT) AS n_sacks, CAST(COALESCE(SUM(l.copies), 0) AS BIGINT) AS copies,
       COALESCE(SUM(l.copies_kg), 0) AS copies_kg, CAST(COALESCE(SUM(l.unweighed), 0) AS BIGINT) AS unweighed,
       0.0175 * COALESCE(SUM(b.n_sacks), 0) + 0.0025 * COALESCE(SUM(l.copies_kg), 0) AS wrapping_kg
FROM d LEFT JOIN unload u ON u.dispatch_id = d.id LEFT JOIN bags b ON b.dispatch_id = d.id
LEFT JOIN lines l ON l.dispatch_id = d.id
GROUP BY 1, 2, 3
"""

# One row for each single copy, numbered in the order of coming and of leaving.
STORAGE_TIME_SQL = f"""
WITH came AS (
  SELECT retail, l['issue_id'] AS issue_id, CAST(invoice_date AS DATE) AS day,
         COALESCE(l['qty_in'], 0) + COALESCE(l['qty_err'], 0) AS n
  FROM (SELECT retail, invoice_date, UNNEST(lines) AS l FROM receipts WHERE {GOODS} AND invoice_date IS NOT NULL)
),
gone AS (
  SELECT d.retail, c['issue_id'] AS issue_id, CAST(d.sent_at AS DATE) AS day, c['qty'] AS n
  FROM (SELECT dispatch_id, UNNEST(contents) AS c FROM sacks) s JOIN dispatches d ON d.id = s.dispatch_id
  WHERE d.sent_at IS NOT NULL
),
copies AS (
  SELECT way, retail, item_id, day, ROW_NUMBER() OVER (PARTITION BY way, retail, item_id ORDER BY day) AS number
  FROM (SELECT way, retail, COALESCE(i.main_id, m.issue_id) AS item_id, day, UNNEST(range(CAST(n AS BIGINT))) AS copy
        FROM (SELECT 'in' AS way, * FROM came UNION ALL SELECT 'out', * FROM gone) m
        LEFT JOIN issues i ON i.id = m.issue_id WHERE n >= 1 AND m.issue_id IS NOT NULL)
),
waits AS (
  SELECT a.retail, a.item_id, b.day - a.day AS days
  FROM copies a JOIN copies b ON a.way = 'in' AND b.way = 'out' AND a.retail IS NOT DISTINCT FROM b.retail
    AND a.item_id = b.item_id AND a.number = b.number
)
SELECT retail, item_id, COUNT(*) AS n_copies, AVG(days) AS mean_days, CAST(MAX(days) AS INTEGER) AS max_days,
       COUNT(*) FILTER (days < 0) AS n_early
FROM waits GROUP BY 1, 2
"""
