"""Missing-value tokens of the CSV extracts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the extracts use for a missing value; matched exactly
# (no trimming, case-sensitive), as a pandas CSV reader treats them by default.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_token(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """NULL when the text is one of ``tokens``, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)
