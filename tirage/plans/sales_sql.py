"""The jobs on the sales export stated as plain SQL for DuckDB, over the tables as views."""

SALES_COMPLETENESS_SQL = """
WITH counts AS (
  SELECT region_id, CAST(date_trunc('month', supply_date) AS DATE) AS supply_month,
         CAST(GREATEST(date_diff('month', supply_date, loaded_at), 0) AS INTEGER) AS age,
         COUNT(*) AS n_rows, COALESCE(-SUM(sold), 0) AS copies
  FROM outlet_sales WHERE ready = 1 AND region_id IS NOT NULL AND supply_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT region_id, supply_month, age, n_rows, copies,
       SUM(copies) OVER (PARTITION BY region_id, supply_month ORDER BY age) AS copies_so_far,
       CAST(SUM(copies) OVER (PARTITION BY region_id, supply_month ORDER BY age) AS DOUBLE)
         / NULLIF(CAST(SUM(copies) OVER (PARTITION BY region_id, supply_month) AS DOUBLE), 0) AS share
FROM counts
"""

PRICE_OUTLIERS_SQL = """
WITH priced AS (
  SELECT *, median(retail_price) OVER (PARTITION BY title_id) AS usual_price FROM outlet_sales
  WHERE region_id IS NOT NULL AND title_id IS NOT NULL AND retail_price IS NOT NULL
),
judged AS (
  SELECT *, retail_price > 3 * usual_price OR 3 * retail_price < usual_price AS outlier FROM priced
),
known AS (
  SELECT *, MAX(CASE WHEN NOT outlier THEN retail_price END) OVER (PARTITION BY region_id, title_id) AS clean_price
  FROM judged
)
SELECT region_id, outlet_id, title_id, issue_id, supply_date, loaded_at, retail_price, usual_price, clean_price
FROM known WHERE outlier
"""
