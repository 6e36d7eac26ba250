"""Reference SQL (DuckDB dialect) for the multi-run jobs and stored outputs.

A run's star is the report star of ``reports_sql`` restricted to the rows
that had landed for that run; ``run_star`` renames its common table
expressions with a prefix so two runs fit in one statement.
"""

import re

from tillroll.plans.reports_sql import ASSIGNED_RETURNS, CLEAN_STAR

_CORE = CLEAN_STAR[: CLEAN_STAR.index("customer_segments AS (")].rstrip().rstrip(",")
_NAMES = [
    "tag_c2", "tag_c", "clean_customers", "tag_p2", "tag_p", "clean_products", "parse_t", "flag_t", "rank_t",
    "tag_t", "clean_transactions", "valid_transactions", "customer_revenue", "stats", "customer_profile",
]
_NAME_RE = re.compile(r"\b(" + "|".join(_NAMES) + r")\b")


def run_star(prefix: str, dims_where: str, tx_where: str) -> str:
    """CTEs of one run's star; dimension and sales rows filtered by the given SQL predicates."""
    body = _CORE.strip()[len("WITH"):]
    body = _NAME_RE.sub(lambda m: f"{prefix}_{m.group(1)}", body)
    body = body.replace("FROM raw_customers", f"FROM (SELECT * FROM raw_customers WHERE {dims_where})")
    body = body.replace("FROM raw_products", f"FROM (SELECT * FROM raw_products WHERE {dims_where})")
    return body.replace("FROM raw_transactions", f"FROM (SELECT * FROM raw_transactions WHERE {tx_where})")


_FIRST = "batch_date <= DATE '2024-06-30'"
_SECOND = "batch_date <= DATE '2024-12-31'"
_SECOND_ONLY = "batch_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'"
_ALL = "true"

TWO_RUNS = "WITH " + run_star("r1", _FIRST, _FIRST) + ",\n" + run_star("r2", _SECOND, _SECOND_ONLY) + "\n"

CUSTOMER_REVENUE_UPSERT_SQL = TWO_RUNS + """
SELECT * FROM r2_customer_revenue
UNION ALL SELECT * FROM r1_customer_revenue o WHERE NOT EXISTS (SELECT 1 FROM r2_customer_revenue n WHERE n.customer_id = o.customer_id)"""
CUSTOMER_REVENUE_REPLACE_SQL = TWO_RUNS + "SELECT * FROM r2_customer_revenue"
# With both runs' gates passing, the second run's revenue replaces the first one's by customer.
PUBLISH_AFTER_GATES_SQL = "WITH " + run_star("r1", _FIRST, _FIRST) + ",\n" + run_star("r2", _ALL, _ALL) + """
SELECT * FROM r2_customer_revenue
UNION ALL SELECT * FROM r1_customer_revenue o WHERE NOT EXISTS (SELECT 1 FROM r2_customer_revenue n WHERE n.customer_id = o.customer_id)"""

DATED_SNAPSHOT_SQL = "WITH " + run_star("r1", _FIRST, _FIRST) + """
SELECT DATE '2024-12-31' AS snapshot_date, * FROM r1_customer_revenue"""

CUSTOMER_PROFILE_CREATE_ONCE_SQL = "WITH " + run_star("r1", _FIRST, _FIRST) + " SELECT * FROM r1_customer_profile"

SNAPSHOT_DIFF_SQL = "WITH " + run_star("r1", _FIRST, _FIRST) + ",\n" + run_star("r2", _ALL, _ALL) + """
SELECT customer_id, o.total_amount AS old_total, n.total_amount AS new_total,
       o.transaction_count AS old_count, n.transaction_count AS new_count,
       CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed'
            WHEN o.total_amount <> n.total_amount OR o.transaction_count <> n.transaction_count THEN 'changed'
            ELSE 'unchanged' END AS status
FROM r1_customer_revenue o FULL OUTER JOIN r2_customer_revenue n USING (customer_id)"""

_FULL = "WITH " + run_star("a", _ALL, _ALL) + "\n"
ETL_BATCH_RUN_SQL = _FULL + "SELECT * FROM a_customer_revenue"
LOAD_STAR_TABLES_SQL = _FULL + """
SELECT 'customers' AS table_name, count(*) AS record_count FROM a_clean_customers
UNION ALL SELECT 'products', count(*) FROM a_clean_products
UNION ALL SELECT 'transactions', count(*) FROM a_valid_transactions"""
CSV_EXPORT_SQL = _FULL + """
SELECT CAST(customer_id AS VARCHAR), CAST(total_amount AS VARCHAR), CAST(transaction_count AS VARCHAR) FROM a_customer_revenue"""
CLUSTERED_LAYOUT_SQL = _FULL + "SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM a_valid_transactions"


def _latest(statement: str) -> str:
    """The statement over the last version of each landed id."""
    for table, key in (("raw_customers", "customer_id"), ("raw_products", "product_id"), ("raw_transactions", "transaction_id")):
        latest = f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY source_file DESC, line_no DESC) = 1)"
        statement = statement.replace(f"FROM {table}", f"FROM {latest}")
    return statement


CORRECTED_STAR_RUN_SQL = _latest(CLEAN_STAR) + "SELECT * FROM customer_revenue"
NET_REVENUE_RUN_SQL = CLEAN_STAR + ASSIGNED_RETURNS + """
, back AS (SELECT customer_id, sum(amount) AS refund, count(DISTINCT transaction_id) AS n FROM assigned GROUP BY customer_id)
SELECT customer_id, total_amount AS gross_amount, CAST(coalesce(refund, 0) AS DECIMAL(20,2)) AS refund_amount,
       CAST(total_amount - coalesce(refund, 0) AS DECIMAL(20,2)) AS net_amount, coalesce(n, 0) AS returned_lines
FROM customer_revenue LEFT JOIN back USING (customer_id)"""
