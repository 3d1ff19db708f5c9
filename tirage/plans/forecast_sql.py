"""The forecast stated a second time, as plain SQL for DuckDB.

Each constant is a complete query over the input tables registered as views
under their own names, with the standing parameters (``as_of`` 2025-06-10,
shift 0, so the period is [2025-02-15, 2025-05-15)). The Spark jobs are tested
against these statements. They are written for clarity with windows and
subqueries, not for scale.
"""

P_START = "TIMESTAMP '2025-02-15 00:00:00'"
P_END = "TIMESTAMP '2025-05-15 00:00:00'"

FORECAST_BASE = f"""
WITH s AS (
  SELECT * FROM outlet_sales
  WHERE region_id IS NOT NULL AND outlet_id IS NOT NULL AND title_id IS NOT NULL
    AND issue_id IS NOT NULL AND supply_date IS NOT NULL
),
p AS (
  SELECT * FROM s WHERE ready = 1 AND supply_date >= {P_START} AND supply_date < {P_END}
),
grid AS (
  SELECT o.region_id, o.outlet_id, t.title_id
  FROM (SELECT DISTINCT region_id, outlet_id FROM p) o
  JOIN (SELECT DISTINCT region_id, title_id FROM p) t ON o.region_id = t.region_id
),
cells AS (
  SELECT g.* FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM post_offices po WHERE po.id = g.outlet_id AND po.lock = 1)
),
iss AS (
  SELECT region_id, outlet_id, title_id, issue_id, supply_date,
         CAST(SUM(received) AS DECIMAL(38,6)) AS received,
         CAST(-SUM(sold) AS DECIMAL(38,6)) AS sold
  FROM p GROUP BY region_id, outlet_id, title_id, issue_id, supply_date
),
up AS (
  SELECT region_id, outlet_id, title_id, issue_id, supply_date, received,
         CASE WHEN received <= sold THEN CAST(sold * 1.2 AS DECIMAL(38,6)) ELSE sold END AS sold,
         CASE WHEN received <= sold THEN 1 ELSE 0 END AS sellout
  FROM iss
),
ot AS (
  SELECT region_id, outlet_id, title_id,
         CAST(ROUND(SUM(received), 2) AS DECIMAL(18,2)) AS received,
         CAST(ROUND(SUM(sold), 2) AS DECIMAL(18,2)) AS sold,
         CAST(SUM(sold) AS DOUBLE) AS sold_sum,
         COUNT(DISTINCT issue_id) AS n_issues
  FROM up GROUP BY region_id, outlet_id, title_id
),
rt AS (
  SELECT region_id, title_id,
         COALESCE(CAST(ROUND(SUM(received), 2) AS DECIMAL(18,2)), 0) AS region_received,
         COALESCE(CAST(ROUND(SUM(sold), 2) AS DECIMAL(18,2)), 0) AS region_sold,
         COUNT(DISTINCT outlet_id) AS n_title_outlets
  FROM up GROUP BY region_id, title_id
),
ro AS (
  SELECT region_id, COUNT(DISTINCT outlet_id) AS n_region_outlets FROM up GROUP BY region_id
),
sch AS (
  SELECT i.title_id, COUNT(DISTINCT d.supply_date) AS n_scheduled
  FROM contract_deliveries d JOIN issues i ON i.id = d.issue_id
  WHERE d.retail = 1 AND d.supply_date >= {P_START} AND d.supply_date < {P_END}
    AND i.title_id IS NOT NULL
  GROUP BY i.title_id
),
pr AS (
  SELECT region_id, title_id, MAX(retail_price) AS price FROM s GROUP BY region_id, title_id
),
w1 AS (
  SELECT c.region_id, c.outlet_id, c.title_id, ot.received, ot.sold,
         COALESCE(ot.sold_sum, 0.0) AS sold_sum, COALESCE(ot.n_issues, 0) AS n_issues
  FROM cells c LEFT JOIN ot
    ON ot.region_id = c.region_id AND ot.outlet_id = c.outlet_id AND ot.title_id = c.title_id
),
w2 AS (
  SELECT *, CASE WHEN n_issues <> 0 THEN sold_sum / n_issues END AS outlet_rate FROM w1
),
w3 AS (
  SELECT w2.*,
         AVG(CASE WHEN n_issues <> 0 THEN CAST(n_issues AS DOUBLE) END)
           OVER (PARTITION BY w2.region_id, w2.title_id) AS avg_issues,
         SUM(outlet_rate) OVER (PARTITION BY w2.region_id, w2.title_id) AS rate_sum,
         rt.region_received, rt.region_sold, rt.n_title_outlets
  FROM w2 LEFT JOIN rt ON rt.region_id = w2.region_id AND rt.title_id = w2.title_id
),
w4 AS (
  SELECT *, CASE WHEN n_title_outlets <> 0 THEN rate_sum / n_title_outlets END AS region_rate FROM w3
),
w5 AS (
  SELECT w4.*, COALESCE(sch.n_scheduled, 0) AS n_scheduled, pr.price
  FROM w4
  LEFT JOIN sch ON sch.title_id = w4.title_id
  LEFT JOIN pr ON pr.region_id = w4.region_id AND pr.title_id = w4.title_id
),
w6 AS (
  SELECT *,
         outlet_rate * n_scheduled AS outlet_units,
         (outlet_rate * n_scheduled) * price AS outlet_revenue,
         region_rate * n_scheduled AS region_units,
         (region_rate * n_scheduled) * price AS region_revenue
  FROM w5
),
w7 AS (
  SELECT w6.*,
         SUM(outlet_units) OVER (PARTITION BY w6.region_id, w6.outlet_id) AS outlet_total_units,
         SUM(outlet_revenue) OVER (PARTITION BY w6.region_id, w6.outlet_id) AS outlet_total_revenue,
         SUM(region_units) OVER (PARTITION BY w6.region_id) / ro.n_region_outlets AS region_total_units,
         SUM(region_revenue) OVER (PARTITION BY w6.region_id) / ro.n_region_outlets AS region_total_revenue
  FROM w6 LEFT JOIN ro ON ro.region_id = w6.region_id
),
w8 AS (
  SELECT *,
         CASE WHEN outlet_total_units <> 0 AND outlet_total_revenue <> 0
              THEN 0.3 * outlet_units / outlet_total_units + 0.7 * outlet_revenue / outlet_total_revenue
              ELSE 0.0 END AS score_outlet,
         CASE WHEN region_total_units <> 0 AND region_total_revenue <> 0
              THEN 0.3 * region_units / region_total_units + 0.7 * region_revenue / region_total_revenue
              ELSE 0.0 END AS score_region,
         CASE WHEN received IS NOT NULL OR sold IS NOT NULL THEN 1 ELSE 2 END AS zone
  FROM w7
),
w9 AS (
  SELECT *,
         CASE WHEN zone = 1 THEN outlet_rate ELSE region_rate END AS rate,
         CASE WHEN zone = 1 THEN score_outlet ELSE score_region END AS score
  FROM w8
),
w10 AS (
  SELECT *,
         CASE WHEN n_scheduled <> 0 THEN rate / 0.7 / CAST(n_scheduled AS DOUBLE)
              * (CASE WHEN zone = 1 THEN CAST(n_issues AS DOUBLE) ELSE avg_issues END) END AS r1
  FROM w9
),
w11 AS (
  SELECT *,
         CASE WHEN ROUND(r1, 9) > 0.4 AND ROUND(r1, 9) < 1 THEN 1
              WHEN zone = 2 AND ROUND(r1, 9) > 0.15 AND ROUND(r1, 9) <= 0.4 THEN 1
              ELSE CAST(ROUND(ROUND(r1, 9), 0) AS INTEGER) END AS qty
  FROM w10
),
rep AS (
  SELECT w.region_id, w.zone, RTRIM(po.name) AS outlet_name, RTRIM(pu.short) AS title_name, w.price,
         CASE WHEN COALESCE(w.n_title_outlets, 0) = 0 THEN 0.0
              WHEN w.zone = 1 THEN CAST(w.received AS DOUBLE)
              ELSE CAST(w.region_received AS DOUBLE) / w.n_title_outlets END AS received,
         CASE WHEN COALESCE(w.n_title_outlets, 0) = 0 THEN 0.0
              WHEN w.zone = 1 THEN CAST(w.sold AS DOUBLE)
              ELSE CAST(w.region_sold AS DOUBLE) / w.n_title_outlets END AS sold,
         CASE WHEN w.zone = 1 THEN CAST(w.n_issues AS DOUBLE) ELSE w.avg_issues END AS n_issues,
         w.n_scheduled, w.score, w.r1, w.qty, w.outlet_id, w.title_id, po.max_titles
  FROM w11 w
  JOIN post_offices po ON po.id = w.outlet_id
  JOIN publications pu ON pu.id = w.title_id
),
ranked AS (
  SELECT rep.*,
         ROW_NUMBER() OVER (PARTITION BY region_id
                            ORDER BY outlet_name ASC NULLS FIRST, ROUND(score, 9) DESC NULLS LAST,
                                     title_name ASC NULLS FIRST, outlet_id, title_id) AS rn,
         ROW_NUMBER() OVER (PARTITION BY region_id, outlet_name
                            ORDER BY ROUND(score, 9) DESC NULLS LAST,
                                     title_name ASC NULLS FIRST, outlet_id, title_id) AS rn0
  FROM rep
)
"""

CELL = "region_id, outlet_id, title_id"
REPORT = ("region_id, zone, outlet_name, title_name, price, received, sold, n_issues, n_scheduled, "
          "score, r1, qty, outlet_id, title_id, max_titles")

PERIOD_SALES_SQL = FORECAST_BASE + "SELECT * FROM p"
ASSORTMENT_GRID_SQL = FORECAST_BASE + "SELECT * FROM grid"
DROP_LOCKED_OUTLETS_SQL = FORECAST_BASE + "SELECT * FROM cells"
TITLE_PRICE_SQL = """
SELECT region_id, title_id, MAX(retail_price) AS price FROM outlet_sales
WHERE region_id IS NOT NULL AND title_id IS NOT NULL GROUP BY region_id, title_id
"""
ISSUE_SALES_SQL = FORECAST_BASE + "SELECT * FROM iss"
SELLOUT_UPLIFT_SQL = FORECAST_BASE + "SELECT * FROM up"
OUTLET_TITLE_STATS_SQL = FORECAST_BASE + f"SELECT {CELL}, received, sold, sold_sum, n_issues FROM w1"
REGION_TITLE_STATS_SQL = FORECAST_BASE + "SELECT * FROM rt"
REGION_OUTLET_COUNT_SQL = FORECAST_BASE + "SELECT * FROM ro"
SCHEDULED_ISSUES_SQL = FORECAST_BASE + """
SELECT t.title_id, COALESCE(sch.n_scheduled, 0) AS n_scheduled
FROM (SELECT DISTINCT title_id FROM issues WHERE title_id IS NOT NULL) t
LEFT JOIN sch ON sch.title_id = t.title_id
"""
OUTLET_SALES_RATE_SQL = FORECAST_BASE + f"SELECT {CELL}, outlet_rate FROM w11"
PEER_BENCHMARKS_SQL = FORECAST_BASE + f"SELECT {CELL}, avg_issues, region_rate FROM w11"
EFFECTIVE_DEMAND_SQL = FORECAST_BASE + (
    f"SELECT {CELL}, n_scheduled, price, outlet_units, outlet_revenue, region_units, region_revenue FROM w11")
DEMAND_TOTALS_SQL = FORECAST_BASE + (
    f"SELECT {CELL}, outlet_total_units, outlet_total_revenue, region_total_units, region_total_revenue FROM w11")
PRIORITY_SCORE_SQL = FORECAST_BASE + f"SELECT {CELL}, score_outlet, score_region FROM w11"
COLD_START_FALLBACK_SQL = FORECAST_BASE + f"SELECT {CELL}, zone, rate, score FROM w11"
RAW_ORDER_QUANTITY_SQL = FORECAST_BASE + f"SELECT {CELL}, zone, r1 FROM w11"
ROUND_ORDER_QUANTITY_SQL = FORECAST_BASE + f"SELECT {CELL}, zone, r1, qty FROM w11"
FORECAST_REPORT_SQL = FORECAST_BASE + f"SELECT {REPORT} FROM rep"
RANK_ASSORTMENT_SQL = FORECAST_BASE + f"SELECT {REPORT}, rn, rn0 FROM ranked"
CAP_ASSORTMENT_SQL = FORECAST_BASE + (
    f"SELECT {REPORT}, rn, rn0 FROM ranked WHERE max_titles IS NULL OR rn0 <= max_titles")
REPLENISHMENT_FORECAST_SQL = FORECAST_BASE + """
SELECT region_id, rn, rn0, zone, outlet_name, title_name, price, received, sold, n_issues, n_scheduled,
       score, r1, qty, outlet_id, title_id, max_titles
FROM ranked
"""
REGION_FORECAST_SQL = REPLENISHMENT_FORECAST_SQL.rstrip() + """
WHERE region_id = (SELECT MIN(region_id) FROM p)
"""
FORECAST_ORDER_TOTALS_SQL = FORECAST_BASE + """
SELECT region_id, title_id, CAST(SUM(qty) AS BIGINT) AS total_qty,
       COUNT(CASE WHEN qty > 0 THEN 1 END) AS n_outlets,
       COUNT(CASE WHEN zone = 2 THEN 1 END) AS n_zone2
FROM ranked GROUP BY region_id, title_id
"""
SELLOUT_RATE_SQL = FORECAST_BASE + """
SELECT region_id, title_id, COUNT(*) AS n_deliveries, CAST(SUM(sellout) AS BIGINT) AS n_sellouts,
       CAST(SUM(sellout) AS DOUBLE) / COUNT(*) AS rate
FROM up GROUP BY region_id, title_id
"""

FORECAST_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'null_{c}' AS reason, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_rows FROM outlet_sales"
    for c in ("region_id", "outlet_id", "title_id", "issue_id", "supply_date"))

FORECAST_UNKNOWN_REFERENCES_SQL = FORECAST_BASE + """
SELECT s.*,
       CASE WHEN o.id IS NULL AND t.id IS NULL THEN 'unknown_outlet_and_title'
            WHEN o.id IS NULL THEN 'unknown_outlet' ELSE 'unknown_title' END AS reason
FROM s LEFT JOIN post_offices o ON o.id = s.outlet_id LEFT JOIN publications t ON t.id = s.title_id
WHERE o.id IS NULL OR t.id IS NULL
"""
