"""Reference SQL (DuckDB dialect) for the daily-run queries."""

from tillroll.plans.runs_sql import run_star

INPUT_PRESENCE_CHECK_SQL = """
SELECT 'customers' AS dataset, count(DISTINCT source_file) AS files, count(*) AS row_count, count(*) > 0 AS present
FROM raw_customers WHERE batch_date <= DATE '2024-12-31'
UNION ALL SELECT 'products', count(DISTINCT source_file), count(*), count(*) > 0 FROM raw_products WHERE batch_date <= DATE '2024-12-31'
UNION ALL SELECT 'transactions', count(DISTINCT source_file), count(*), count(*) > 0 FROM raw_transactions WHERE batch_date <= DATE '2024-12-31'"""

_R1 = "batch_date <= DATE '2024-06-30'"
_R2 = "batch_date <= DATE '2024-12-31'"


def _summary(prefix: str, run_date: str, revenue: str) -> str:
    return f"""
SELECT DATE '{run_date}' AS execution_date,
  (SELECT count(*) FROM {prefix}_clean_customers) AS customers_count,
  (SELECT count(*) FROM {prefix}_clean_products) AS products_count,
  (SELECT count(*) FROM {prefix}_valid_transactions) AS transactions_count,
  (SELECT count(*) FROM {revenue}) AS revenue_records_count,
  (SELECT CAST(CAST(CASE WHEN 2 * (c % n) > n THEN c // n + 1 WHEN 2 * (c % n) = n THEN c // n + (c // n) % 2 ELSE c // n END AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2))
   FROM (SELECT CAST(sum(total_amount) * 100 AS HUGEINT) AS c, count(*) AS n FROM {revenue})) AS avg_customer_revenue,
  (SELECT max(total_amount) FROM {revenue}) AS max_customer_revenue,
  (SELECT min(total_amount) FROM {revenue}) AS min_customer_revenue,
  (SELECT sum(total_amount) FROM {revenue}) AS total_revenue"""


# Run 2 upserts its revenue over run 1's: new totals replace old ones by customer.
SCHEDULED_DAILY_RUN_SQL = (
    "WITH " + run_star("r1", _R1, _R1) + ",\n" + run_star("r2", _R2, _R2) + """,
up AS (SELECT * FROM r2_customer_revenue UNION ALL SELECT * FROM r1_customer_revenue o
       WHERE NOT EXISTS (SELECT 1 FROM r2_customer_revenue n WHERE n.customer_id = o.customer_id))"""
    + _summary("r2", "2024-12-31", "up")
)
