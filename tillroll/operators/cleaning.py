"""Cleaning of the three extracts.

Each cleaner first *tags* every raw row with the first rule it fails
(``reason``) and the offending raw text (``raw_value``), keeping the cleaned
values alongside. Clean rows, the rejects table and the audit counts all come
from that one tagged frame, so "input = kept + rejected" holds by construction.

Rules, in the order they are applied:

customers     invalid_email, invalid_registration_date; NULL names -> 'Unknown'
products      invalid_price; category normalized; NULL name -> 'Unknown Product'
transactions  unparseable_measure, invalid_date, duplicate, non_positive_measure

Transactions keep that order on purpose: duplicates are removed among
date-valid lines *before* the positivity filter, so a first copy with quantity
0 removes its later valid copy too. "First" is file order
(source_file, line_no), never an arbitrary pick, so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    decimal_text_to_cents,
    email_is_valid,
    iso_registration_date,
    normalize_category,
    null_if_token,
    strict_ymd_date,
    whole_number,
)
from tillroll.operators.keys import key_hash, marked_by_bits, may_share, repeated_bits
from tillroll.session import staged
from tillroll.sources.raw import EXTRA_COLUMNS

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "registration_date"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price"]
TRANSACTION_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "transaction_date",
    "quantity",
    "amount",
]
# Lines equal in these (NULLs equal) are duplicates; the id and quantity are
# deliberately not part of the key.
DUPLICATE_KEY = ["customer_id", "product_id", "transaction_date", "amount"]
FILE_ORDER = ["source_file", "line_no"]
LANDING = ["batch_date", "source_file", "line_no", "ingested_at"]

CUSTOMER_REASONS = ("invalid_email", "invalid_registration_date")
PRODUCT_REASONS = ("invalid_price",)
TRANSACTION_REASONS = ("unparseable_measure", "invalid_date", "duplicate", "non_positive_measure")


def _extra(df: DataFrame) -> list[str]:
    """The column with further columns of the landed files, if there is one."""
    return [EXTRA_COLUMNS] if EXTRA_COLUMNS in df.columns else []


def _unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` followed by the further columns of the landed files."""
    return df.select(*columns, *(f"{c}.*" for c in _extra(df)))


# ---------------------------------------------------------------- customers


def tag_customers(raw: DataFrame) -> DataFrame:
    """Raw customers with cleaned values plus ``reason`` and ``raw_value``."""
    email = null_if_token("email")
    registered = iso_registration_date(null_if_token("registration_date"))
    email_ok = email_is_valid(email)
    return raw.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.coalesce(null_if_token("first_name"), F.lit("Unknown")).alias("first_name"),
        F.coalesce(null_if_token("last_name"), F.lit("Unknown")).alias("last_name"),
        email.alias("email"),
        registered.alias("registration_date"),
        *LANDING,
        *_extra(raw),
        F.when(~email_ok, F.lit("invalid_email"))
        .when(registered.isNull(), F.lit("invalid_registration_date"))
        .alias("reason"),
        F.when(~email_ok, F.col("email"))
        .when(registered.isNull(), F.col("registration_date"))
        .alias("raw_value"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customers with a valid email and registration date; no deduplication."""
    return tag_customers(raw).filter(F.col("reason").isNull()).transform(_unpacked, CUSTOMER_COLUMNS)


# ---------------------------------------------------------------- products


def tag_products(raw: DataFrame) -> DataFrame:
    price = decimal_text_to_cents(null_if_token("price"))
    return raw.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.coalesce(null_if_token("product_name"), F.lit("Unknown Product")).alias("product_name"),
        normalize_category(null_if_token("category")).alias("category"),
        price.alias("price"),
        *LANDING,
        *_extra(raw),
        F.when(F.coalesce(price > 0, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit("invalid_price"))
        .alias("reason"),
        F.when(F.coalesce(price > 0, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.col("price"))
        .alias("raw_value"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Products with a positive price and a normalized category; no deduplication."""
    return tag_products(raw).filter(F.col("reason").isNull()).transform(_unpacked, PRODUCT_COLUMNS)


# ---------------------------------------------------------------- transactions


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Typed sales lines with ``entry_ok`` and ``date_ok`` flags.

    entry_ok is false when a present quantity is not a whole number or a
    present amount is not numeric text; the amount is rounded half up to
    cents on entry, before duplicates are compared.

    Built as consecutive projections so that each text is parsed once: the
    flags refer to the parsed columns instead of repeating their expressions.
    Lines that are parsed already are returned as they are.
    """
    if "entry_ok" in raw.columns:
        return raw
    texts = raw.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("transaction_date").alias("raw_transaction_date"),
        null_if_token("quantity").alias("_qty_text"),
        null_if_token("amount").alias("_amount_text"),
        *LANDING,
        *_extra(raw),
    )
    typed = texts.select(
        "*",
        strict_ymd_date(null_if_token("raw_transaction_date")).alias("transaction_date"),
        whole_number("_qty_text").alias("quantity"),
        decimal_text_to_cents("_amount_text").alias("amount"),
    )
    bad_measure = (F.col("_qty_text").isNotNull() & F.col("quantity").isNull()) | (
        F.col("_amount_text").isNotNull() & F.col("amount").isNull()
    )
    return typed.select(
        *TRANSACTION_COLUMNS,
        *LANDING,
        "raw_transaction_date",
        *_extra(typed),
        (~bad_measure).alias("entry_ok"),
        F.col("transaction_date").isNotNull().alias("date_ok"),
    )


def parsed_once(lines: DataFrame) -> DataFrame:
    """``lines`` for jobs that filter them by parsed values where they landed.

    Spark moves such filters to the raw texts, which are then parsed again for
    every condition. It moves none past rows that come from an array.
    """
    return lines.select(F.inline(F.array(F.struct(*lines.columns))))


def is_candidate() -> F.Column:
    """Whether a parsed line passes the entry and date rules, and so takes part in duplicate removal."""
    return F.col("entry_ok") & F.col("date_ok")


def _positive():
    return F.coalesce((F.col("quantity") > 0) & (F.col("amount") > 0), F.lit(False))


def stored_lines(raw: DataFrame) -> DataFrame:
    """The parsed lines, stored, for jobs that read them several times."""
    return staged(parse_transactions(raw), "parsed-lines")


def repeated_keys(lines: DataFrame, key: list[str] = DUPLICATE_KEY, others: DataFrame | None = None) -> DataFrame:
    """The bits of keys that several candidates among stored lines and ``others`` have.

    Only the hash of each line's key is shuffled for this.
    """
    hashes = lines.filter(is_candidate()).select(key_hash(key).alias("_hash"))
    if others is not None:
        hashes = hashes.union(others.select(key_hash(key)))
    return repeated_bits(hashes)


def _lone_and_shared(lines: DataFrame, key: list[str], others: DataFrame | None = None, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Parsed lines in two parts: those that have no duplicate, and candidates that may have some, also among ``others``."""
    return may_share(lines, key_hash(key), repeated_keys(lines, key, others) if repeated is None else repeated, among=is_candidate())


def sorted_out(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parsed lines in three parts: valid ones without a duplicate, invalid ones without one, and those that may have one.

    The last two are few and are stored. Most lines are in the first part, which
    is left where it landed: to parse it again takes no longer than to store it.
    """
    repeated = staged(repeated_keys(parsed_once(lines.select(*DUPLICATE_KEY, "entry_ok", "date_ok"))), "repeated-keys")
    marked = marked_by_bits(parsed_once(lines), key_hash(DUPLICATE_KEY), repeated, "_shares", among=is_candidate())
    valid = ~F.col("_shares") & is_candidate() & _positive()
    others = staged(marked.filter(~valid), "doubtful-lines")
    return tuple(df.select(*lines.columns) for df in (marked.filter(valid), others.filter("not _shares"), others.filter("_shares")))


def first_per_key(parsed: DataFrame, columns: list[str], key: list[str]) -> DataFrame:
    """The first candidate in file order of each key, from an aggregate over all the lines given."""
    carried = [c for c in columns if c not in key]
    position = F.when(is_candidate(), F.struct(*FILE_ORDER))
    winners = parsed.groupBy(*key).agg(F.min_by(F.struct(*carried), position).alias("_first"))
    return winners.filter(F.col("_first").isNotNull()).select(*key, "_first.*").select(*columns)


def dedup_keep_first(
    raw: DataFrame,
    columns: list[str] = TRANSACTION_COLUMNS + LANDING,
    per: tuple[str, ...] = (),
    parts: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Date-valid, parseable lines, first of each duplicate group in file order.

    Only the ``columns`` asked for are read and shuffled with the key. With
    ``per``, lines that differ in those columns are no duplicates.

    A ``min_by`` aggregate per duplicate key keeps the line with the smallest
    file position. It aggregates map-side first, so even a duplicate group
    holding a large share of all lines reaches the final aggregation as one
    row per task. Lines that fail entry or date rules take part with a NULL
    position, which ``min_by`` ignores; a group with no candidate yields NULL
    and is dropped after the aggregate, so the candidate test is never pushed
    below the parsing projection.

    Lines that are parsed already are cheap to read again, so of these only lines that
    may have a duplicate are shuffled. ``parts`` are those without a duplicate and the others, if known.
    """
    parsed = parse_transactions(raw)
    key = [*per, *DUPLICATE_KEY]
    if parsed is not raw:
        return first_per_key(parsed, columns, key)
    lone, shared = parts or _lone_and_shared(raw, key)
    return lone.filter(is_candidate()).select(*columns).unionByName(first_per_key(shared, columns, key))


def clean_transactions(raw: DataFrame, with_landing: bool = False, parts: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Date filter, keep-first duplicate removal, then positive quantity and amount."""
    columns = TRANSACTION_COLUMNS + (LANDING if with_landing else [])
    return dedup_keep_first(raw, columns + _extra(raw), parts=parts).filter(_positive()).transform(_unpacked, columns)


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Each group of two or more duplicate lines: the line kept, and the ids of those dropped in file order.

    Only places and ids are gathered per group, never whole lines. A repeated
    copy of a line is a dropped line too.
    """
    line = F.struct(*FILE_ORDER, "transaction_id")
    groups = parse_transactions(raw).groupBy(*DUPLICATE_KEY).agg(F.sort_array(F.collect_list(F.when(is_candidate(), line))).alias("lines"))
    kept, dropped = F.get("lines", F.lit(0)), F.slice("lines", 2, F.size("lines"))
    return groups.filter(F.size("lines") > 1).select(
        *DUPLICATE_KEY,
        *(kept[c].alias(f"kept_{c}") for c in ("transaction_id", *FILE_ORDER)),
        F.transform(dropped, lambda d: d["transaction_id"]).alias("dropped_transaction_ids"),
        (F.size("lines") - 1).cast("bigint").alias("dropped_rows"),
    )


def tag_transactions(raw: DataFrame, parts: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Every raw sales line with its typed values and first failed rule.

    Lines without a duplicate are judged where they are. The others are
    compared without ranking them, so no duplicate group or set of exact copies
    is ever handled by one task:

    1. exact copies (same file position, same content) collapse into one row
       with a ``copies`` count (an aggregate that combines map-side);
    2. the first file position of each duplicate key is another such
       aggregate;
    3. lines join their key's first position (a hot key is split by adaptive
       skew handling) and each line expands back into ``copies`` rows: the
       first line keeps its own outcome once, its extra copies and all later
       lines are duplicates.
    """
    lone, shared = parts or _lone_and_shared(raw if "entry_ok" in raw.columns else stored_lines(raw), DUPLICATE_KEY)
    shared = shared.drop("ingested_at", *_extra(shared))
    per_line = shared.groupBy(*shared.columns).agg(F.count(F.lit(1)).alias("_copies"))
    position = F.struct(*FILE_ORDER)
    firsts = per_line.groupBy(*[F.col(k).alias(f"_k_{k}") for k in DUPLICATE_KEY]).agg(F.min(position).alias("_first"))
    joined = per_line.join(firsts, [per_line[k].eqNullSafe(firsts[f"_k_{k}"]) for k in DUPLICATE_KEY])
    non_positive = F.when(~_positive(), F.lit("non_positive_measure"))
    again = F.lit("duplicate")
    reasons = F.when(
        position == F.col("_first"), F.concat(F.array(non_positive), F.array_repeat(again, (F.col("_copies") - 1).cast("int")))
    ).otherwise(F.array_repeat(again, F.col("_copies").cast("int")))
    own = F.when(~F.col("entry_ok"), F.lit("unparseable_measure")).when(~F.col("date_ok"), F.lit("invalid_date")).otherwise(non_positive)
    raw_value = F.when(F.col("entry_ok") & ~F.col("date_ok"), F.col("raw_transaction_date")).alias("raw_value")
    columns = [*TRANSACTION_COLUMNS, "batch_date", *FILE_ORDER]
    return lone.select(*columns, own.alias("reason"), raw_value).unionByName(joined.select(*columns, F.explode(reasons).alias("reason"), raw_value))


# ---------------------------------------------------------------- rejects and audit


def _rejects(tagged: DataFrame, table_name: str, id_col: str) -> DataFrame:
    return tagged.filter(F.col("reason").isNotNull()).select(
        F.lit(table_name).alias("table_name"),
        "source_file",
        "line_no",
        F.col(id_col).alias("record_id"),
        "reason",
        "raw_value",
        "batch_date",
    )


def rejected_rows(
    raw_customers: DataFrame,
    raw_products: DataFrame,
    raw_transactions: DataFrame,
    with_batch_date: bool = False,
    parts: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Every dropped raw row with its first failed rule and offending raw text.

    ``parts`` are the sales lines as ``sorted_out``, if known.
    """
    _, invalid, shared = parts or sorted_out(parse_transactions(raw_transactions))
    out = (
        _rejects(tag_customers(raw_customers), "customers", "customer_id")
        .unionByName(_rejects(tag_products(raw_products), "products", "product_id"))
        .unionByName(_rejects(tag_transactions(raw_transactions, (invalid, shared)), "transactions", "transaction_id"))
    )
    return out if with_batch_date else out.drop("batch_date")


def _transaction_outcome_counts(raw_transactions: DataFrame) -> DataFrame:
    """(reason, rows) for sales lines from counts alone, without ranking lines.

    duplicates = candidate lines - duplicate groups; both counts come from
    aggregates that combine map-side, so no duplicate group, however large,
    is handled by a single task.
    """
    parsed = parse_transactions(raw_transactions)
    stages = parsed.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(~F.col("entry_ok")).alias("unparseable_measure"),
        F.count_if(F.col("entry_ok") & ~F.col("date_ok")).alias("invalid_date"),
        F.count_if(is_candidate()).alias("candidates"),
    )
    firsts = dedup_keep_first(raw_transactions, [*DUPLICATE_KEY, "quantity"]).agg(
        F.count(F.lit(1)).alias("firsts"), F.count_if(~_positive()).alias("non_positive_measure")
    )

    def pairs(df, names):
        return df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("bigint").alias("v")) for n in names])).alias("p")).select("p.*")

    stacked = pairs(stages, ["input", "unparseable_measure", "invalid_date", "candidates"]).unionByName(
        pairs(firsts, ["firsts", "non_positive_measure"])
    )
    names = ["input", "unparseable_measure", "invalid_date", "candidates", "firsts", "non_positive_measure"]
    row = stacked.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in names])
    outcomes = [
        ("input", F.col("input")),
        ("unparseable_measure", F.col("unparseable_measure")),
        ("invalid_date", F.col("invalid_date")),
        ("duplicate", F.col("candidates") - F.col("firsts")),
        ("non_positive_measure", F.col("non_positive_measure")),
        ("kept", F.col("firsts") - F.col("non_positive_measure")),
    ]
    out = row.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), v.alias("rows")) for r, v in outcomes])).alias("o")
    ).select("o.*")
    return out.filter(F.col("reason").isin("input", "kept") | (F.col("rows") > 0))


def _dimension_outcome_counts(tagged: DataFrame, reasons: tuple[str, ...]) -> DataFrame:
    """(reason, rows) of a tagged dimension; 'input' and 'kept' are there for an empty one too."""
    counts = tagged.agg(
        F.count(F.lit(1)).alias("input"), F.count_if(F.col("reason").isNull()).alias("kept"), *(F.count_if(F.col("reason") == r).alias(r) for r in reasons)
    )
    outcomes = F.array(*(F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows")) for r in ("input", "kept", *reasons)))
    return counts.select(F.inline(outcomes)).filter(F.col("reason").isin("input", "kept") | (F.col("rows") > 0))


def cleaning_audit(raw_customers: DataFrame, raw_products: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Rows in ('input'), kept ('kept') and removed per reason, per table."""
    counts = {
        "customers": _dimension_outcome_counts(tag_customers(raw_customers), CUSTOMER_REASONS),
        "products": _dimension_outcome_counts(tag_products(raw_products), PRODUCT_REASONS),
        "transactions": _transaction_outcome_counts(raw_transactions),
    }
    named = [df.select(F.lit(name).alias("table_name"), "reason", F.col("rows").cast("bigint").alias("rows")) for name, df in counts.items()]
    return named[0].unionByName(named[1]).unionByName(named[2])


# ---------------------------------------------------------------- single-rule views


def email_flags(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        "source_file",
        "line_no",
        "customer_id",
        "email",
        email_is_valid(null_if_token("email")).alias("email_valid"),
    )


def date_flags(raw_transactions: DataFrame) -> DataFrame:
    parsed = strict_ymd_date(null_if_token("transaction_date"))
    return raw_transactions.select(
        "source_file",
        "line_no",
        "transaction_id",
        "transaction_date",
        parsed.isNotNull().alias("date_valid"),
        parsed.alias("parsed_date"),
    )


def registration_date_parse(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        "source_file",
        "line_no",
        "customer_id",
        "registration_date",
        iso_registration_date(null_if_token("registration_date")).alias("parsed_date"),
    )


def category_normalize(raw_products: DataFrame) -> DataFrame:
    """One row per distinct raw category text (NULL included) and its standard form."""
    distinct = raw_products.select(F.col("category").alias("raw_category")).distinct()
    return distinct.select("raw_category", normalize_category(null_if_token("raw_category")).alias("category"))


def price_coercion(raw_products: DataFrame) -> DataFrame:
    value = decimal_text_to_cents(null_if_token("price"))
    return raw_products.select(
        "source_file",
        "line_no",
        "product_id",
        "price",
        value.alias("price_value"),
        F.coalesce(value > 0, F.lit(False)).alias("keep"),
    )
