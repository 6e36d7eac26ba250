"""Reference SQL (DuckDB dialect) for the keyed merges and change history."""

CUSTOMER_LATEST_UPSERT_SQL = """
SELECT customer_id, first_name, last_name, email, registration_date, batch_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file DESC, line_no DESC) AS rk FROM raw_customers)
WHERE rk = 1"""

PRODUCT_LATEST_UPSERT_SQL = """
SELECT product_id, product_name, category, price, batch_date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, line_no DESC) AS rk FROM raw_products)
WHERE rk = 1"""

TRANSACTION_CORRECTIONS_MERGE_SQL = """
SELECT transaction_id, customer_id, product_id, transaction_date, quantity, amount, batch_date, source_file, line_no, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_file DESC, line_no DESC) AS rk FROM raw_transactions)
WHERE rk = 1"""

CUSTOMER_HISTORY_SCD2_SQL = """
WITH o AS (
  SELECT *, lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl, lag(email) OVER w AS pe,
         lag(registration_date) OVER w AS pr, row_number() OVER w AS rn
  FROM raw_customers WINDOW w AS (PARTITION BY customer_id ORDER BY source_file, line_no)),
v AS (
  SELECT * FROM o WHERE rn = 1 OR first_name IS DISTINCT FROM pf OR last_name IS DISTINCT FROM pl
                     OR email IS DISTINCT FROM pe OR registration_date IS DISTINCT FROM pr)
SELECT customer_id, first_name, last_name, email, registration_date, batch_date AS valid_from,
       lead(batch_date) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY source_file, line_no)"""
