"""The loading and quality jobs stated as plain SQL for DuckDB, over the tables as views."""

SALES_KEY_NULL = ("region_id IS NULL OR outlet_id IS NULL OR title_id IS NULL OR issue_id IS NULL "
                  "OR supply_date IS NULL")

SALES_QUALITY_REPORT_SQL = f"""
SELECT 'null_key' AS check_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM outlet_sales WHERE {SALES_KEY_NULL}
UNION ALL
SELECT 'unknown_outlet', CAST(COUNT(*) AS BIGINT) FROM outlet_sales s
WHERE s.outlet_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM post_offices p WHERE p.id = s.outlet_id)
UNION ALL
SELECT 'unknown_title', CAST(COUNT(*) AS BIGINT) FROM outlet_sales s
WHERE s.title_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM publications p WHERE p.id = s.title_id)
UNION ALL
SELECT 'unknown_issue', CAST(COUNT(*) AS BIGINT) FROM outlet_sales s
WHERE s.issue_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issues i WHERE i.id = s.issue_id)
UNION ALL
SELECT 'repeated_row', CAST((SELECT COUNT(*) FROM outlet_sales)
                            - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM outlet_sales) d) AS BIGINT)
UNION ALL
SELECT 'not_final', CAST(COUNT(*) AS BIGINT) FROM outlet_sales WHERE ready IS NULL OR ready <> 1
UNION ALL
SELECT 'null_measure', CAST(COUNT(*) AS BIGINT) FROM outlet_sales WHERE received IS NULL OR sold IS NULL
"""

DISPATCH_QUALITY_REPORT_SQL = """
WITH sl AS (SELECT id AS sack_id, UNNEST(contents) AS c FROM sacks),
rl AS (SELECT id AS receipt_id, UNNEST(lines) AS l FROM receipts),
ck AS (SELECT id AS sack_id, contents, UNNEST(checks) AS ch FROM sacks),
cl AS (SELECT sack_id, contents, UNNEST(ch['lines']) AS l FROM ck)
SELECT 'sack_unknown_dispatch' AS check_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM sacks s
WHERE NOT EXISTS (SELECT 1 FROM dispatches d WHERE d.id = s.dispatch_id)
UNION ALL
SELECT 'line_unknown_issue', CAST(COUNT(*) AS BIGINT) FROM sl
WHERE sl.c['issue_id'] IS NULL OR NOT EXISTS (SELECT 1 FROM issues i WHERE i.id = sl.c['issue_id'])
UNION ALL
SELECT 'null_number', CAST(COUNT(*) AS BIGINT) FROM dispatches WHERE number IS NULL
UNION ALL
SELECT 'null_sent_at', CAST(COUNT(*) AS BIGINT) FROM dispatches WHERE sent_at IS NULL
UNION ALL
SELECT 'unknown_point', CAST(COUNT(*) AS BIGINT) FROM dispatches d
WHERE d.point_id IS NULL OR NOT EXISTS (SELECT 1 FROM send_points p WHERE p.id = d.point_id)
UNION ALL
SELECT 'receipt_line_unknown_issue', CAST(COUNT(*) AS BIGINT) FROM rl
WHERE rl.l['issue_id'] IS NULL OR NOT EXISTS (SELECT 1 FROM issues i WHERE i.id = rl.l['issue_id'])
UNION ALL
SELECT 'check_line_not_in_sack', CAST(COUNT(*) AS BIGINT) FROM cl
WHERE NOT COALESCE(list_contains(list_transform(cl.contents, lambda x: x['issue_id']), cl.l['issue_id']), FALSE)
"""

SACK_LINES_FLATTEN_SQL = """
WITH sl AS (
  SELECT id AS sack_id, dispatch_id, UNNEST(contents) AS c, UNNEST(generate_series(1, len(contents))) AS line_no
  FROM sacks
)
SELECT sl.sack_id, CAST(sl.line_no AS INTEGER) AS line_no, sl.dispatch_id, sl.c['issue_id'] AS issue_id,
       sl.c['qty'] AS qty, d.sent_at, d.retail
FROM sl LEFT JOIN dispatches d ON d.id = sl.dispatch_id
"""

RECEIPT_LINES_FLATTEN_SQL = """
WITH rl AS (
  SELECT id AS receipt_id, retail, invoice_date, type_id, UNNEST(lines) AS l,
         UNNEST(generate_series(1, len(lines))) AS line_no
  FROM receipts
)
SELECT receipt_id, CAST(line_no AS INTEGER) AS line_no, retail, invoice_date, type_id, l['issue_id'] AS issue_id,
       l['qty_in'] AS qty_in, l['qty_err'] AS qty_err, l['weight_grams'] AS weight_grams
FROM rl
"""

INCREMENTAL_SALES_LOAD_SQL = """
SELECT * FROM outlet_sales
WHERE region_id IS NOT NULL AND outlet_id IS NOT NULL AND title_id IS NOT NULL AND issue_id IS NOT NULL
  AND supply_date IS NOT NULL
"""
