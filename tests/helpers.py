import collections
import datetime
import decimal

import duckdb


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral() else str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v)))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(data_dir, tables=("raw_customers", "raw_products", "raw_transactions", "raw_returns"), files=""):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet{files}')")
    return con


def assert_same(spark_rows, duck_rows):
    a, b = multiset(spark_rows), multiset(duck_rows)
    assert a == b, f"only in Spark: {list((a - b).elements())[:5]}; only in SQL: {list((b - a).elements())[:5]}"
