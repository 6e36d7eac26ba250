"""Reference SQL (DuckDB dialect) for the month-by-month load."""

from tillroll.plans.reports_sql import CLEAN_STAR

INCREMENTAL_STAR_RUN_SQL = CLEAN_STAR + """
, landed AS (
  SELECT t.customer_id, t.amount, date_trunc('month', t.batch_date) AS line_month,
         (SELECT date_trunc('month', min(batch_date)) FROM tag_c2 c WHERE reason IS NULL AND c.customer_id = t.customer_id) AS customer_month,
         (SELECT date_trunc('month', min(batch_date)) FROM tag_p2 p WHERE reason IS NULL AND p.product_id = t.product_id) AS product_month
  FROM tag_t t WHERE t.reason IS NULL)
SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)), count(*), count(*) FILTER (line_month < greatest(customer_month, product_month))
FROM landed WHERE customer_month IS NOT NULL AND product_month IS NOT NULL GROUP BY customer_id"""
