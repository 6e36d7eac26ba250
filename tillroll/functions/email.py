"""Email shape check."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local part of letters, digits and ._%+-, an '@', a domain of letters, digits,
# dots and hyphens, a dot, and a top-level domain of two or more ASCII letters.
# One trailing newline is tolerated; nothing is trimmed or case-folded.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"


def email_is_valid(col: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """True when the email has a valid shape; NULL and empty give False."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(pattern), F.lit(False))
