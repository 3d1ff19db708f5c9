"""The jobs built on a forecast, stated a second time as plain SQL for DuckDB (see ``forecast_sql``)."""

from tirage.plans.forecast_sql import FORECAST_BASE, P_END, P_START

AHEAD_START = "TIMESTAMP '2025-06-10 00:00:00'"
AHEAD_END = "TIMESTAMP '2025-09-10 00:00:00'"
PAST_START = "TIMESTAMP '2024-11-15 00:00:00'"
PAST_END = "TIMESTAMP '2025-02-15 00:00:00'"
GOODS = "type_id IN (1, 2, 3, 5, 6, 9, 10, 16, 100)"

SHORTAGE_ALLOCATION_SQL = FORECAST_BASE + f""",
lines AS (
  SELECT UNNEST(lines) AS l FROM receipts
  WHERE retail = 1 AND {GOODS} AND invoice_date >= {AHEAD_START} AND invoice_date < {AHEAD_END}
),
arrived AS (
  SELECT l['issue_id'] AS issue_id,
         CAST(COALESCE(SUM(l['qty_in']), 0) + COALESCE(SUM(l['qty_err']), 0) AS BIGINT) AS available
  FROM lines GROUP BY 1
),
wanting AS (
  SELECT i.id AS issue_id, r.region_id, r.outlet_id, a.available, r.qty AS wanted,
         COALESCE(SUM(r.qty) OVER (PARTITION BY i.id ORDER BY ROUND(r.score, 9) DESC NULLS LAST, r.region_id, r.outlet_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM rep r JOIN issues i ON i.title_id = r.title_id JOIN arrived a ON a.issue_id = i.id
  WHERE r.qty > 0
)
SELECT issue_id, region_id, outlet_id, available, CAST(wanted AS BIGINT) AS wanted,
       CAST(GREATEST(LEAST(wanted, available - before), 0) AS BIGINT) AS allocated
FROM wanting
"""

ORDER_WORKLOAD_PLAN_SQL = FORECAST_BASE + f""",
due AS (
  SELECT DISTINCT issue_id, supply_date FROM contract_deliveries
  WHERE retail = 1 AND supply_date >= {AHEAD_START} AND supply_date < {AHEAD_END}
),
served AS (
  SELECT r.region_id, d.issue_id, d.supply_date, i.title_id, r.qty, i.weight_grams,
         CASE WHEN i.pack_size <> 0 THEN i.pack_size END AS pack
  FROM rep r JOIN issues i ON i.title_id = r.title_id JOIN due d ON d.issue_id = i.id
  WHERE r.qty > 0
)
SELECT region_id, issue_id, supply_date, title_id, COUNT(*) AS n_outlets, CAST(SUM(qty) AS BIGINT) AS copies,
       CAST(COALESCE(SUM(CASE WHEN qty // pack > 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS pack_picks,
       CAST(COALESCE(SUM(qty // pack), 0) AS BIGINT) AS packs,
       CAST(COALESCE(SUM(CASE WHEN qty % pack > 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS loose_picks,
       CAST(COALESCE(SUM(qty % pack), 0) AS BIGINT) AS loose_copies,
       SUM(qty) * ANY_VALUE(weight_grams) / 1000 AS weight_kg
FROM served GROUP BY region_id, issue_id, supply_date, title_id
"""

PAST_FORECAST = FORECAST_BASE.replace(P_START, PAST_START).replace(P_END, PAST_END)

FORECAST_BACKTEST_SQL = f"""
WITH ordered AS (
  SELECT f.region_id, f.outlet_id, f.title_id, COALESCE(f.qty * n.n_scheduled, 0) AS ordered
  FROM ({PAST_FORECAST} SELECT * FROM rep) f
  LEFT JOIN ({FORECAST_BASE} SELECT * FROM sch) n ON n.title_id = f.title_id
),
outcome AS (
  SELECT region_id, outlet_id, title_id, COALESCE(SUM(sold), 0) AS sold
  FROM ({FORECAST_BASE} SELECT * FROM up) GROUP BY region_id, outlet_id, title_id
),
cells AS (
  SELECT region_id, outlet_id, title_id, o.ordered, COALESCE(s.sold, 0) AS sold
  FROM ordered o FULL JOIN outcome s USING (region_id, outlet_id, title_id)
)
SELECT region_id, title_id, COUNT(ordered) AS n_outlets, CAST(COALESCE(SUM(ordered), 0) AS BIGINT) AS ordered,
       CAST(COALESCE(SUM(sold) FILTER (ordered IS NOT NULL), 0) AS DECIMAL(38,6)) AS sold,
       CAST(COALESCE(SUM(GREATEST(ordered - sold, 0)) FILTER (ordered IS NOT NULL), 0) AS DECIMAL(38,6)) AS surplus,
       CAST(COALESCE(SUM(GREATEST(sold - ordered, 0)) FILTER (ordered IS NOT NULL), 0) AS DECIMAL(38,6)) AS shortage,
       CAST(COALESCE(SUM(sold) FILTER (ordered IS NULL), 0) AS DECIMAL(38,6)) AS sold_outside
FROM cells GROUP BY region_id, title_id
"""
