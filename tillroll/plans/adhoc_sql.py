"""Reference SQL (DuckDB dialect) for the sample ad-hoc statement."""

from tillroll.plans.reports_sql import CLEAN_STAR

ADHOC_SQL_SQL = CLEAN_STAR + """
, days AS (SELECT customer_id, transaction_date - min(transaction_date) OVER (PARTITION BY customer_id) AS after, min(transaction_date) OVER (PARTITION BY customer_id) AS start FROM valid_transactions),
buyers AS (SELECT customer_id, start, bool_or(after BETWEEN 1 AND 30) AS back FROM days GROUP BY ALL)
SELECT strftime(start, '%Y-%m') AS first_month, count(*) AS buyers, count(*) FILTER (WHERE back) AS back_within_30_days FROM buyers GROUP BY 1"""
