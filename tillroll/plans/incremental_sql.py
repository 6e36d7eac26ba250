"""Reference SQL (DuckDB dialect) for the day-by-day jobs."""

from tillroll.plans.reports_sql import CLEAN_STAR

INCREMENTAL_DAILY_LOAD_SQL = CLEAN_STAR + "SELECT * FROM clean_transactions"

BACKFILL_REPLAY_SQL = CLEAN_STAR + """,
cf AS (SELECT customer_id, min(batch_date) AS f FROM tag_c2 WHERE reason IS NULL GROUP BY 1),
pf AS (SELECT product_id, min(batch_date) AS f FROM tag_p2 WHERE reason IS NULL GROUP BY 1),
day_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, customer_id, product_id, transaction_date, amount
                                 ORDER BY source_file, line_no) AS dk
    FROM flag_t WHERE entry_ok AND date_ok)
  WHERE dk = 1 AND coalesce(quantity > 0 AND amount > 0, false)),
per_day AS (
  SELECT l.customer_id, l.batch_date, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS transaction_count
  FROM day_lines l JOIN cf ON cf.customer_id = l.customer_id JOIN pf ON pf.product_id = l.product_id
  WHERE cf.f <= l.batch_date AND pf.f <= l.batch_date GROUP BY 1, 2)
SELECT customer_id, total_amount, transaction_count, batch_date AS last_batch_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC) AS rk FROM per_day) WHERE rk = 1"""
