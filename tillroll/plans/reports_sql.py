"""Reference SQL (DuckDB dialect) for the report queries.

Each constant states in plain SQL what the matching query in
``tillroll.plans.reports`` returns, over views named after the landing tables
(raw_customers, raw_products, raw_transactions). The tests run both and
compare them as multisets. The SQL favours obviousness over speed: cleaning is
spelled out once in ``CLEAN_STAR`` and every report selects from it.
"""

from tillroll.functions.nulls import NULL_TOKENS
from tillroll.sources.raw import BUSINESS_COLUMNS, RETURNS_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# Characters Python's str.strip() removes, spelled out for RE2.
_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _strip(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '^{_WS}+', ''), '{_WS}+$', '')"


def _exact(c: str) -> str:
    s = _strip(c)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN "
        f"(CASE WHEN regexp_matches({s}, '[eE]') THEN TRY_CAST(TRY_CAST({s} AS DOUBLE) AS DECIMAL(38,10)) "
        f"ELSE TRY_CAST({s} AS DECIMAL(38,18)) END) END)"
    )


def _cents(c: str) -> str:
    return f"TRY_CAST(round({_exact(c)}, 2) AS DECIMAL(10,2))"


def _strict_date(c: str) -> str:
    parts = [f"TRY_CAST(split_part({c}, '-', {i}) AS INTEGER)" for i in (1, 2, 3)]
    padded = f"printf('%04d-%02d-%02d', {parts[0]}, {parts[1]}, {parts[2]})"
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND substr({c}, 1, 4) <> '0000' "
        f"THEN CAST(try_strptime({padded}, '%Y-%m-%d') AS DATE) END)"
    )


def _registration_date(c: str) -> str:
    return (
        f"(CASE WHEN substr({c}, 1, 4) = '0000' THEN NULL "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%dT%H:%M:%S') AS DATE) END)"
    )


def _email_ok(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}\\n?'), false)"


def _category(c: str) -> str:
    s = _strip(c)
    title = f"array_to_string(list_transform(regexp_extract_all({s}, '(\\pL+|\\PL+)'), lambda x: upper(x[1]) || lower(x[2:])), '')"
    return (
        f"(CASE WHEN {c} IS NULL THEN 'Unknown' "
        f"WHEN lower({s}) = 'electronics' THEN 'Electronics' WHEN lower({s}) = 'sports' THEN 'Sports' "
        f"WHEN lower({s}) IN ('office supplies', 'office_supplies') THEN 'Office Supplies' "
        f"ELSE {title} END)"
    )


def _half_up_mean(total: str, n: str) -> str:
    """Exact half-up mean of positive decimal totals, via integer cents."""
    cents = f"CAST({total} * 100 AS HUGEINT)"
    return f"CAST(CAST((2 * {cents} + {n}) // (2 * {n}) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2))"


def _half_even_mean(total: str, n: str) -> str:
    cents = f"CAST({total} * 100 AS HUGEINT)"
    q, r = f"({cents} // {n})", f"({cents} % {n})"
    rounded = f"(CASE WHEN 2 * {r} > {n} THEN {q} + 1 WHEN 2 * {r} = {n} THEN {q} + ({q} % 2) ELSE {q} END)"
    return f"CAST(CAST({rounded} AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2))"


# Typed, tagged and cleaned rows of the three extracts, then the star.
CLEAN_STAR = f"""
WITH
tag_c AS (
  SELECT customer_id, coalesce({_tok('first_name')}, 'Unknown') AS first_name,
         coalesce({_tok('last_name')}, 'Unknown') AS last_name, {_tok('email')} AS email,
         {_registration_date(_tok('registration_date'))} AS registration_date,
         batch_date, source_file, line_no, email AS raw_email, registration_date AS raw_registration_date
  FROM raw_customers),
tag_c2 AS (
  SELECT *, CASE WHEN NOT {_email_ok('email')} THEN 'invalid_email'
                 WHEN registration_date IS NULL THEN 'invalid_registration_date' END AS reason,
            CASE WHEN NOT {_email_ok('email')} THEN raw_email
                 WHEN registration_date IS NULL THEN raw_registration_date END AS raw_value
  FROM tag_c),
clean_customers AS (SELECT customer_id, first_name, last_name, email, registration_date FROM tag_c2 WHERE reason IS NULL),
tag_p AS (
  SELECT product_id, coalesce({_tok('product_name')}, 'Unknown Product') AS product_name,
         {_category(_tok('category'))} AS category, {_cents(_tok('price'))} AS price,
         batch_date, source_file, line_no, price AS raw_price
  FROM raw_products),
tag_p2 AS (
  SELECT *, CASE WHEN coalesce(price > 0, false) THEN NULL ELSE 'invalid_price' END AS reason,
            CASE WHEN coalesce(price > 0, false) THEN NULL ELSE raw_price END AS raw_value
  FROM tag_p),
clean_products AS (SELECT product_id, product_name, category, price FROM tag_p2 WHERE reason IS NULL),
parse_t AS (
  SELECT transaction_id, customer_id, product_id,
         {_strict_date(_tok('transaction_date'))} AS transaction_date,
         CASE WHEN {_exact(_tok('quantity'))} = floor({_exact(_tok('quantity'))}) THEN TRY_CAST({_exact(_tok('quantity'))} AS BIGINT) END AS quantity,
         {_cents(_tok('amount'))} AS amount,
         {_tok('quantity')} AS qty_text, {_tok('amount')} AS amount_text,
         transaction_date AS raw_transaction_date, batch_date, source_file, line_no
  FROM raw_transactions),
flag_t AS (
  SELECT *, NOT ((qty_text IS NOT NULL AND quantity IS NULL) OR (amount_text IS NOT NULL AND amount IS NULL)) AS entry_ok,
            transaction_date IS NOT NULL AS date_ok
  FROM parse_t),
rank_t AS (
  SELECT *, CASE WHEN entry_ok AND date_ok THEN row_number() OVER (
              PARTITION BY entry_ok AND date_ok, customer_id, product_id, transaction_date, amount
              ORDER BY source_file, line_no) END AS rk
  FROM flag_t),
tag_t AS (
  SELECT *, CASE WHEN NOT entry_ok THEN 'unparseable_measure' WHEN NOT date_ok THEN 'invalid_date'
                 WHEN rk > 1 THEN 'duplicate'
                 WHEN NOT coalesce(quantity > 0 AND amount > 0, false) THEN 'non_positive_measure' END AS reason,
            CASE WHEN entry_ok AND NOT date_ok THEN raw_transaction_date END AS raw_value
  FROM rank_t),
clean_transactions AS (
  SELECT transaction_id, customer_id, product_id, transaction_date, quantity, amount FROM tag_t WHERE reason IS NULL),
valid_transactions AS (
  SELECT * FROM clean_transactions t
  WHERE EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = t.customer_id)
    AND EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = t.product_id)),
customer_revenue AS (
  SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS transaction_count
  FROM valid_transactions GROUP BY customer_id),
stats AS (
  SELECT customer_id, sum(amount) AS s, count(*) AS n, min(transaction_date) AS f, max(transaction_date) AS l
  FROM valid_transactions GROUP BY customer_id),
customer_profile AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email,
         CAST(coalesce(s.s, 0) AS DECIMAL(20,2)) AS total_amount, coalesce(s.n, 0) AS transaction_count,
         coalesce({_half_up_mean('s.s', 's.n')}, CAST(0 AS DECIMAL(20,2))) AS avg_transaction_amount,
         coalesce(s.f, c.registration_date) AS first_transaction_date,
         coalesce(s.l, c.registration_date) AS last_transaction_date
  FROM clean_customers c LEFT JOIN stats s USING (customer_id)),
customer_segments AS (
  SELECT customer_id, first_name || ' ' || last_name AS customer_name, email, total_amount, transaction_count,
         avg_transaction_amount,
         CASE WHEN total_amount >= 200 THEN 'High Value' WHEN total_amount >= 100 THEN 'Medium Value'
              ELSE 'Low Value' END AS customer_segment
  FROM customer_profile WHERE total_amount > 0),
with_category AS (
  SELECT v.*, p.category FROM valid_transactions v JOIN clean_products p USING (product_id)),
category_revenue AS (
  SELECT category, count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(amount) AS DECIMAL(20,2)) AS category_revenue, count(*) AS total_transactions,
         {_half_up_mean('sum(amount)', 'count(*)')} AS avg_transaction_amount
  FROM with_category GROUP BY category),
monthly_revenue AS (
  SELECT strftime(transaction_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(amount) AS DECIMAL(20,2)) AS monthly_revenue, count(*) AS transaction_count,
         {_half_up_mean('sum(amount)', 'count(*)')} AS avg_transaction_amount
  FROM valid_transactions GROUP BY 1),
counts AS (
  SELECT (SELECT count(*) FROM clean_customers) AS customers_count,
         (SELECT count(*) FROM clean_products) AS products_count,
         (SELECT count(*) FROM valid_transactions) AS transactions_count,
         (SELECT count(*) FROM customer_revenue) AS revenue_records_count),
revenue_stats AS (
  SELECT sum(total_amount) AS s, count(*) AS n, max(total_amount) AS mx, min(total_amount) AS mn FROM customer_revenue),
data_summary AS (
  SELECT c.*,
         coalesce(CASE WHEN r.n > 0 THEN {_half_even_mean('r.s', 'r.n')} END, CAST(0 AS DECIMAL(20,2))) AS avg_customer_revenue,
         CAST(coalesce(r.mx, 0) AS DECIMAL(20,2)) AS max_customer_revenue,
         CAST(coalesce(r.mn, 0) AS DECIMAL(20,2)) AS min_customer_revenue,
         CAST(coalesce(r.s, 0) AS DECIMAL(20,2)) AS total_revenue
  FROM counts c, revenue_stats r),
flagged AS (
  SELECT t.*, t.customer_id IN (SELECT customer_id FROM clean_customers) IS TRUE AS has_c,
              t.product_id IN (SELECT product_id FROM clean_products) IS TRUE AS has_p
  FROM clean_transactions t)
"""

_T6 = "transaction_id, customer_id, product_id, transaction_date, quantity, amount"

EMAIL_FLAGS_SQL = f"""SELECT source_file, line_no, customer_id, email, {_email_ok(_tok('email'))} AS email_valid FROM raw_customers"""

DATE_FLAGS_SQL = f"""SELECT source_file, line_no, transaction_id, transaction_date,
  {_strict_date(_tok('transaction_date'))} IS NOT NULL AS date_valid, {_strict_date(_tok('transaction_date'))} AS parsed_date
FROM raw_transactions"""

REGISTRATION_DATE_PARSE_SQL = f"""SELECT source_file, line_no, customer_id, registration_date,
  {_registration_date(_tok('registration_date'))} AS parsed_date FROM raw_customers"""

CATEGORY_NORMALIZE_SQL = f"""SELECT raw_category, {_category(_tok('raw_category'))} AS category
FROM (SELECT DISTINCT category AS raw_category FROM raw_products)"""

PRICE_COERCION_SQL = f"""SELECT source_file, line_no, product_id, price, {_cents(_tok('price'))} AS price_value,
  coalesce({_cents(_tok('price'))} > 0, false) AS keep FROM raw_products"""

DEDUP_KEEP_FIRST_SQL = CLEAN_STAR + f"SELECT {_T6} FROM tag_t WHERE entry_ok AND date_ok AND rk = 1"
CLEAN_CUSTOMERS_SQL = CLEAN_STAR + "SELECT * FROM clean_customers"
CLEAN_PRODUCTS_SQL = CLEAN_STAR + "SELECT * FROM clean_products"
CLEAN_TRANSACTIONS_SQL = CLEAN_STAR + "SELECT * FROM clean_transactions"
REJECTED_ROWS_SQL = CLEAN_STAR + """
SELECT 'customers' AS table_name, source_file, line_no, customer_id AS record_id, reason, raw_value FROM tag_c2 WHERE reason IS NOT NULL
UNION ALL SELECT 'products', source_file, line_no, product_id, reason, raw_value FROM tag_p2 WHERE reason IS NOT NULL
UNION ALL SELECT 'transactions', source_file, line_no, transaction_id, reason, raw_value FROM tag_t WHERE reason IS NOT NULL"""
CLEANING_AUDIT_SQL = CLEAN_STAR + """,
outcomes AS (
  SELECT 'customers' AS table_name, coalesce(reason, 'kept') AS reason FROM tag_c2
  UNION ALL SELECT 'products', coalesce(reason, 'kept') FROM tag_p2
  UNION ALL SELECT 'transactions', coalesce(reason, 'kept') FROM tag_t)
SELECT table_name, reason, count(*) AS rows FROM outcomes GROUP BY ALL
UNION ALL SELECT table_name, 'input', count(*) FROM outcomes GROUP BY table_name"""
REJECTS_BY_BATCH_SQL = CLEAN_STAR + """
SELECT table_name, batch_date, reason, count(*) AS rows FROM (
  SELECT 'customers' AS table_name, batch_date, reason FROM tag_c2 WHERE reason IS NOT NULL
  UNION ALL SELECT 'products', batch_date, reason FROM tag_p2 WHERE reason IS NOT NULL
  UNION ALL SELECT 'transactions', batch_date, reason FROM tag_t WHERE reason IS NOT NULL) GROUP BY ALL"""
LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT CAST(batch_date - d AS INTEGER) AS lag_days, count(*) AS rows, count(amount) AS amount_text_rows
FROM (SELECT batch_date, amount, {_strict_date(_tok('transaction_date'))} AS d FROM raw_transactions)
WHERE d IS NOT NULL GROUP BY 1"""

VALID_TRANSACTIONS_SQL = CLEAN_STAR + "SELECT * FROM valid_transactions"
CUSTOMER_ORPHANS_SQL = CLEAN_STAR + f"SELECT {_T6} FROM flagged WHERE NOT has_c"
PRODUCT_ORPHANS_SQL = CLEAN_STAR + f"SELECT {_T6} FROM flagged WHERE NOT has_p"
INTEGRITY_REPORT_SQL = CLEAN_STAR + """
SELECT count(*) FILTER (WHERE NOT has_c) AS orphaned_customer_transactions,
       count(*) FILTER (WHERE NOT has_p) AS orphaned_product_transactions,
       count(*) FILTER (WHERE has_c AND has_p) AS valid_transactions, count(*) AS total_transactions
FROM flagged"""
ORPHAN_REVENUE_LOSS_SQL = CLEAN_STAR + """,
kinds(kind) AS (VALUES ('customer'), ('product'), ('both')),
lost AS (SELECT CASE WHEN NOT has_c AND NOT has_p THEN 'both' WHEN NOT has_c THEN 'customer' ELSE 'product' END AS kind, amount
         FROM flagged WHERE NOT (has_c AND has_p))
SELECT k.kind, count(l.kind) AS lines, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(20,2)) AS amount
FROM kinds k LEFT JOIN lost l USING (kind) GROUP BY k.kind"""

CUSTOMER_REVENUE_SQL = CLEAN_STAR + "SELECT * FROM customer_revenue"
REVENUE_RANKING_SQL = CUSTOMER_REVENUE_SQL
CUSTOMER_PROFILE_SQL = CLEAN_STAR + "SELECT * FROM customer_profile"
CUSTOMER_SEGMENTS_SQL = CLEAN_STAR + "SELECT * FROM customer_segments"
SEGMENT_SUMMARY_SQL = CLEAN_STAR + """
SELECT customer_segment, count(*) AS customers, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM customer_segments GROUP BY 1"""
CATEGORY_REVENUE_SQL = CLEAN_STAR + "SELECT * FROM category_revenue"
MONTHLY_REVENUE_SQL = CLEAN_STAR + "SELECT * FROM monthly_revenue"
CATEGORY_MONTHLY_REVENUE_SQL = CLEAN_STAR + f"""
SELECT category, strftime(transaction_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS transaction_count,
       {_half_up_mean('sum(amount)', 'count(*)')} AS avg_transaction_amount
FROM with_category GROUP BY 1, 2"""
CUSTOMER_CATEGORY_REVENUE_SQL = CLEAN_STAR + """
SELECT customer_id, category, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS transaction_count
FROM with_category GROUP BY 1, 2"""
COHORT_MONTHLY_REVENUE_SQL = CLEAN_STAR + """,
cohort AS (SELECT customer_id, strftime(min(transaction_date), '%Y-%m') AS cohort_month FROM valid_transactions GROUP BY 1)
SELECT cohort_month, strftime(transaction_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS transaction_count
FROM valid_transactions JOIN cohort USING (customer_id) GROUP BY 1, 2"""
DAYS_TO_FIRST_PURCHASE_SQL = CLEAN_STAR + """
SELECT customer_id, r.registration_date, f.first_transaction_date,
       CAST(f.first_transaction_date - r.registration_date AS INTEGER) AS days
FROM (SELECT customer_id, min(transaction_date) AS first_transaction_date FROM valid_transactions GROUP BY 1) f
JOIN (SELECT customer_id, min(registration_date) AS registration_date FROM clean_customers GROUP BY 1) r USING (customer_id)"""
INACTIVE_CUSTOMERS_SQL = CLEAN_STAR + """
SELECT * FROM clean_customers c WHERE NOT EXISTS (SELECT 1 FROM valid_transactions v WHERE v.customer_id = c.customer_id)"""
CATEGORY_SIZES_SQL = CLEAN_STAR + "SELECT category, count(*) AS product_count FROM clean_products GROUP BY 1"
RECENT_TRANSACTIONS_SQL = CLEAN_STAR + """
SELECT v.*, c.first_name, c.last_name, p.product_name
FROM valid_transactions v JOIN clean_customers c USING (customer_id) JOIN clean_products p USING (product_id)"""
REVENUE_RECONCILIATION_SQL = CLEAN_STAR + """
SELECT a.v AS valid_total, b.v AS customer_total, c.v AS category_total, d.v AS monthly_total,
       (a.v IS NOT DISTINCT FROM b.v AND a.v IS NOT DISTINCT FROM c.v AND a.v IS NOT DISTINCT FROM d.v) AS consistent
FROM (SELECT CAST(sum(amount) AS DECIMAL(20,2)) AS v FROM valid_transactions) a,
     (SELECT CAST(sum(total_amount) AS DECIMAL(20,2)) AS v FROM customer_revenue) b,
     (SELECT CAST(sum(category_revenue) AS DECIMAL(20,2)) AS v FROM category_revenue) c,
     (SELECT CAST(sum(monthly_revenue) AS DECIMAL(20,2)) AS v FROM monthly_revenue) d"""

TABLE_ROW_COUNTS_SQL = CLEAN_STAR + """
SELECT 'Customers' AS table_name, customers_count AS record_count FROM counts
UNION ALL SELECT 'Products', products_count FROM counts
UNION ALL SELECT 'Transactions', transactions_count FROM counts
UNION ALL SELECT 'Customer Revenue', revenue_records_count FROM counts"""
DATA_SUMMARY_SQL = CLEAN_STAR + "SELECT * FROM data_summary"
TOTAL_REVENUE_LINE_SQL = CLEAN_STAR + """
SELECT 'Total Revenue: $' || CAST(CAST(round(sum(total_amount), 2) AS DECIMAL(20,2)) AS VARCHAR) AS line FROM customer_revenue"""
LOAD_CHECK_COUNTS_SQL = CLEAN_STAR + """
SELECT 'Customers' AS label, CAST(customers_count AS VARCHAR) AS value FROM counts
UNION ALL SELECT 'Products', CAST(products_count AS VARCHAR) FROM counts
UNION ALL SELECT 'Transactions', CAST(transactions_count AS VARCHAR) FROM counts
UNION ALL SELECT 'Customer Revenue', CAST(revenue_records_count AS VARCHAR) FROM counts
UNION ALL SELECT 'Total Revenue', 'Total Revenue: $' || CAST(CAST(round(sum(total_amount), 2) AS DECIMAL(20,2)) AS VARCHAR) FROM customer_revenue"""
OUTPUT_QUALITY_GATES_SQL = CLEAN_STAR + """,
g AS (
  SELECT 'rows_customers' AS check_name, customers_count AS record_count, CASE WHEN customers_count = 0 THEN 1 ELSE 0 END AS violations FROM counts
  UNION ALL SELECT 'rows_products', products_count, CASE WHEN products_count = 0 THEN 1 ELSE 0 END FROM counts
  UNION ALL SELECT 'rows_transactions', transactions_count, CASE WHEN transactions_count = 0 THEN 1 ELSE 0 END FROM counts
  UNION ALL SELECT 'rows_customer_revenue', revenue_records_count, CASE WHEN revenue_records_count = 0 THEN 1 ELSE 0 END FROM counts
  UNION ALL SELECT 'email_without_at', count(*), count(*) FILTER (WHERE email IS NOT NULL AND email NOT LIKE '%@%') FROM clean_customers
  UNION ALL SELECT 'non_positive_amount', count(*), count(*) FILTER (WHERE amount <= 0) FROM valid_transactions)
SELECT check_name, record_count, violations, violations = 0 AS passed FROM g"""
DUPLICATE_KEYS_SQL = CLEAN_STAR + """
SELECT 'customers' AS table_name, 'customer_id' AS key_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM clean_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'customers', 'email', email, count(*) FROM clean_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM clean_products GROUP BY product_id HAVING count(*) > 1"""


def _nn(table: str, view: str, cols) -> str:
    return "\n".join(
        f"UNION ALL SELECT '{table}', 'not_null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {view}" for c in cols
    )


def _uq(table: str, view: str, key: str) -> str:
    return (
        f"UNION ALL SELECT '{table}', 'unique_{key}', coalesce(sum(n) FILTER (WHERE n > 1), 0) "
        f"FROM (SELECT {key}, count(*) AS n FROM {view} WHERE {key} IS NOT NULL GROUP BY 1)"
    )


CONSTRAINT_VIOLATIONS_SQL = CLEAN_STAR + f"""
SELECT 'products' AS table_name, 'positive_price' AS check_name, count(*) FILTER (WHERE price <= 0) AS violations FROM clean_products
UNION ALL SELECT 'transactions', 'positive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM valid_transactions
UNION ALL SELECT 'transactions', 'positive_amount', count(*) FILTER (WHERE amount <= 0) FROM valid_transactions
{_nn('customers', 'clean_customers', ['customer_id', 'first_name', 'last_name', 'email', 'registration_date'])}
{_nn('products', 'clean_products', ['product_id', 'product_name', 'category', 'price'])}
{_nn('transactions', 'valid_transactions', ['transaction_id', 'customer_id', 'product_id', 'transaction_date', 'quantity', 'amount'])}
{_nn('customer_revenue', 'customer_revenue', ['customer_id', 'total_amount', 'transaction_count'])}
{_uq('customers', 'clean_customers', 'customer_id')}
{_uq('customers', 'clean_customers', 'email')}
{_uq('products', 'clean_products', 'product_id')}
{_uq('transactions', 'valid_transactions', 'transaction_id')}
{_uq('customer_revenue', 'customer_revenue', 'customer_id')}
UNION ALL SELECT 'transactions', 'fk_customer', count(*) FROM valid_transactions v WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = v.customer_id)
UNION ALL SELECT 'transactions', 'fk_product', count(*) FROM valid_transactions v WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = v.product_id)
UNION ALL SELECT 'customer_revenue', 'fk_customer', count(*) FROM customer_revenue r WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = r.customer_id)"""


CATEGORY_REVENUE_DAILY_TREND_SQL = CLEAN_STAR + """
, daily AS (SELECT category, transaction_date, sum(amount) AS revenue FROM with_category GROUP BY ALL)
SELECT d.category, d.transaction_date, CAST(any_value(d.revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(e.revenue) AS DECIMAL(20,2)) AS revenue_7_days
FROM daily d JOIN daily e ON e.category = d.category AND e.transaction_date BETWEEN d.transaction_date - 6 AND d.transaction_date
GROUP BY d.category, d.transaction_date"""

REPORTED_REVENUE_HISTORY_SQL = CLEAN_STAR + """
, closes AS (
  SELECT strftime(batch_date, '%Y-%m') AS closing_month FROM raw_customers UNION SELECT strftime(batch_date, '%Y-%m') FROM raw_products
  UNION SELECT strftime(batch_date, '%Y-%m') FROM raw_transactions),
landed AS (
  SELECT strftime(t.transaction_date, '%Y-%m') AS month, t.amount, strftime(t.batch_date, '%Y-%m') AS line_month,
         (SELECT strftime(min(batch_date), '%Y-%m') FROM tag_c2 c WHERE reason IS NULL AND c.customer_id = t.customer_id) AS customer_month,
         (SELECT strftime(min(batch_date), '%Y-%m') FROM tag_p2 p WHERE reason IS NULL AND p.product_id = t.product_id) AS product_month
  FROM tag_t t WHERE t.reason IS NULL),
reported AS (
  SELECT closing_month, month, sum(amount) AS revenue, count(*) AS n
  FROM closes JOIN landed ON line_month <= closing_month AND customer_month <= closing_month AND product_month <= closing_month GROUP BY ALL)
SELECT closing_month, month, CAST(revenue AS DECIMAL(20,2)), n,
       CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY month ORDER BY closing_month), 0) AS DECIMAL(20,2)) FROM reported"""

PRODUCTS_BOUGHT_TOGETHER_SQL = CLEAN_STAR + """
, items AS (SELECT DISTINCT customer_id, transaction_date, product_id FROM valid_transactions WHERE customer_id <> 1),
baskets AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets, any_value(n) AS product_baskets, count(*) / any_value(n) AS share
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.transaction_date = b.transaction_date AND a.product_id <> b.product_id
JOIN baskets ON baskets.product_id = a.product_id GROUP BY a.product_id, b.product_id"""

CUSTOMER_REPEAT_RATE_SQL = CLEAN_STAR + """
, months AS (
  SELECT customer_id, strftime(min(transaction_date), '%Y-%m') AS cohort_month, count(DISTINCT strftime(transaction_date, '%Y-%m')) AS n
  FROM valid_transactions GROUP BY customer_id)
SELECT cohort_month, count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeat_customers, count(*) FILTER (WHERE n > 1) / count(*) AS repeat_rate
FROM months GROUP BY cohort_month"""

PRODUCT_REVENUE_CLASSES_SQL = CLEAN_STAR + """
, ranked AS (
  SELECT product_id, sum(amount) AS revenue, row_number() OVER w AS revenue_rank, sum(sum(amount)) OVER (w ROWS UNBOUNDED PRECEDING) AS running, sum(sum(amount)) OVER () AS total
  FROM valid_transactions GROUP BY product_id WINDOW w AS (ORDER BY sum(amount) DESC, product_id))
SELECT product_id, CAST(revenue AS DECIMAL(20,2)), revenue_rank, CAST(running AS DECIMAL(20,2)) AS running_revenue,
       CASE WHEN (running - revenue) * 100 < total * 80 THEN 'A' WHEN (running - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked"""

SALES_WITH_LIST_PRICE_SQL = CLEAN_STAR + f"""
, priced AS (
  SELECT {_T6}, (SELECT p.price FROM tag_p2 p WHERE p.reason IS NULL AND p.product_id = v.product_id AND p.batch_date <= v.transaction_date
                 ORDER BY p.source_file DESC, p.line_no DESC LIMIT 1) AS list_price
  FROM valid_transactions v)
SELECT *, CAST(quantity * list_price - amount AS DECIMAL(20,2)) AS discount FROM priced"""

PRICE_HISTORY_SCD2_SQL = CLEAN_STAR + """
, rows_ AS (SELECT *, lag(price) OVER w AS before FROM tag_p2 WHERE reason IS NULL WINDOW w AS (PARTITION BY product_id ORDER BY source_file, line_no)),
versions AS (SELECT * FROM rows_ WHERE before IS DISTINCT FROM price)
SELECT product_id, price, batch_date AS valid_from, lead(batch_date) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY source_file, line_no)"""

# The returns that count, each with the valid sales line it belongs to.
ASSIGNED_RETURNS = f"""
, latest_returns AS (
  SELECT return_id, transaction_id, {_strict_date(_tok('return_date'))} AS return_date, {_exact(_tok('quantity'))} AS quantity, {_cents(_tok('amount'))} AS amount
  FROM raw_returns QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY source_file DESC, line_no DESC) = 1),
counted_returns AS (SELECT * FROM latest_returns WHERE return_date IS NOT NULL AND quantity > 0 AND quantity = floor(quantity) AND amount > 0),
returnable AS (
  SELECT transaction_id, customer_id, product_id FROM tag_t t
  WHERE reason IS NULL AND customer_id IN (SELECT customer_id FROM clean_customers) AND product_id IN (SELECT product_id FROM clean_products)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file DESC, line_no DESC) = 1),
assigned AS (SELECT r.*, l.customer_id, l.product_id FROM counted_returns r JOIN returnable l USING (transaction_id))"""

PRODUCT_RETURN_RATES_SQL = CLEAN_STAR + ASSIGNED_RETURNS + """
, back AS (SELECT product_id, count(DISTINCT transaction_id) AS n, sum(amount) AS refund FROM assigned GROUP BY product_id)
SELECT product_id, count(*) AS sold_lines, coalesce(any_value(n), 0) AS returned_lines, coalesce(any_value(n), 0) / count(*) AS return_rate,
       CAST(coalesce(any_value(refund), 0) AS DECIMAL(20,2)) AS refund_amount
FROM valid_transactions LEFT JOIN back USING (product_id) GROUP BY product_id"""

DUPLICATE_GROUPS_REPORT_SQL = CLEAN_STAR + """
SELECT customer_id, product_id, transaction_date, amount, (list(transaction_id ORDER BY source_file, line_no))[1] AS kept_transaction_id,
       (list(source_file ORDER BY source_file, line_no))[1] AS kept_source_file, (list(line_no ORDER BY source_file, line_no))[1] AS kept_line_no,
       (list(transaction_id ORDER BY source_file, line_no))[2:] AS dropped_transaction_ids, count(*) - 1 AS dropped_rows
FROM flag_t WHERE entry_ok AND date_ok GROUP BY customer_id, product_id, transaction_date, amount HAVING count(*) > 1"""


def _profile(name: str, column: str) -> str:
    value = f"CAST({column} AS VARCHAR)"
    present = f"SELECT {value} AS v, count(*) AS n FROM raw_{name} WHERE {_tok(value)} IS NOT NULL GROUP BY 1"
    return f"""SELECT '{name}', '{column}', (SELECT count(*) FROM raw_{name}), (SELECT count(*) FROM raw_{name} WHERE {_tok(value)} IS NULL), count(*),
       coalesce(max(length(v)), 0), (SELECT v FROM ({present}) ORDER BY n DESC, v LIMIT 1), coalesce(max(n), 0) FROM ({present})"""


_LANDED = {**BUSINESS_COLUMNS, "returns": RETURNS_COLUMNS}
COLUMN_PROFILE_SQL = "\nUNION ALL ".join(_profile(name, column) for name, columns in _LANDED.items() for column in columns)

LANDING_FILE_AUDIT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}', source_file, count(*), count(*) - count(DISTINCT line_no), max(line_no),
       len(list_filter(range(2, max(line_no) + 1), lambda i: NOT list_contains(list(line_no), i))) FROM raw_{name} GROUP BY source_file"""
    for name in _LANDED
)

CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE known AS (SELECT DISTINCT customer_id, email FROM raw_customers WHERE {_email_ok(_tok('email'))}),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM known a JOIN known b USING (email)),
reach AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM raw_customers UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
groups_ AS (SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a)
SELECT * FROM groups_"""
