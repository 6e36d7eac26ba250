"""Small landing tables built inside tests (all values made up for the tests)."""

import datetime as dt

RAW_CUSTOMER = (
    "customer_id bigint, first_name string, last_name string, email string, registration_date string, "
    "batch_date date, source_file string, line_no bigint, ingested_at timestamp"
)
RAW_PRODUCT = (
    "product_id bigint, product_name string, category string, price string, "
    "batch_date date, source_file string, line_no bigint, ingested_at timestamp"
)
RAW_TRANSACTION = (
    "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date string, quantity string, "
    "amount string, batch_date date, source_file string, line_no bigint, ingested_at timestamp"
)


def customers(spark, rows, day=dt.date(2024, 1, 2)):
    """rows: (customer_id, first_name, last_name, email, registration_date)."""
    return spark.createDataFrame([(*r, day, f"dt={day}/customers-000.csv", i + 2, dt.datetime.combine(day, dt.time(1)) + dt.timedelta(seconds=i)) for i, r in enumerate(rows)], RAW_CUSTOMER)


def products(spark, rows, day=dt.date(2024, 1, 2)):
    """rows: (product_id, product_name, category, price)."""
    return spark.createDataFrame([(*r, day, f"dt={day}/products-000.csv", i + 2, dt.datetime.combine(day, dt.time(1)) + dt.timedelta(seconds=i)) for i, r in enumerate(rows)], RAW_PRODUCT)


def transactions(spark, rows, day=dt.date(2024, 1, 2), source=None):
    """rows: (transaction_id, customer_id, product_id, transaction_date, quantity, amount)."""
    source = source or f"dt={day}/transactions-000.csv"
    return spark.createDataFrame([(*r, day, source, i + 2, dt.datetime.combine(day, dt.time(2)) + dt.timedelta(seconds=i)) for i, r in enumerate(rows)], RAW_TRANSACTION)


def write_landing(customers_df, products_df, transactions_df, folder):
    """Write the three landing tables under ``folder`` as the readers expect them."""
    customers_df.write.mode("overwrite").parquet(f"{folder}/raw_customers.parquet")
    products_df.write.mode("overwrite").parquet(f"{folder}/raw_products.parquet")
    transactions_df.write.mode("overwrite").parquet(f"{folder}/raw_transactions.parquet")
    return folder


RAW_RETURN = (
    "return_id bigint, transaction_id bigint, return_date string, quantity string, amount string, reason string, "
    "batch_date date, source_file string, line_no bigint, ingested_at timestamp"
)


def returns(spark, rows, day=dt.date(2024, 1, 2)):
    """rows: (return_id, transaction_id, return_date, quantity, amount, reason)."""
    return spark.createDataFrame([(*r, day, f"dt={day}/returns-000.csv", i + 2, dt.datetime.combine(day, dt.time(3))) for i, r in enumerate(rows)], RAW_RETURN)
