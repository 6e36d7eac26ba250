"""Text to number conversion without exceptions.

Numbers arrive as text. A value is numeric when, after removing outer white
space, it is an optional sign, digits with an optional decimal point, and an
optional exponent. Anything else (NaN, inf, currency symbols, words) is NULL.
Casts are ``try_cast`` so a bad cell never fails a job under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters numeric text may consist of; the decimal cast then enforces the
# grammar (sign, digits, point, exponent) and rejects anything else. Checking
# the characters first keeps out non-ASCII digits, which the cast would accept.
NUMERIC_CHARS = "0123456789eE.+-"
# White space removed around numbers and categories: the characters Python's
# str.strip() removes (ASCII white space, the information separators and the
# Unicode space separators).
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Most numbers are plain digits. They need no stripping or checking of each character, which takes several times as long as the cast.
PLAIN_WHOLE = r"\A[0-9]{1,18}\z"
PLAIN_DECIMAL = r"\A[0-9]+(?:\.[0-9]+)?\z"
# Wide enough to hold any whole quantity written with a fraction or exponent.
_EXACT = "decimal(38,18)"


def _col(col):
    return F.col(col) if isinstance(col, str) else col


def strip_white_space(col: Column | str) -> Column:
    return F.btrim(_col(col), F.lit(WHITE_SPACE))


def _numeric_chars_only(s: Column) -> Column:
    return F.length(F.translate(s, NUMERIC_CHARS, "")) == 0


def decimal_text_to_cents(col: Column | str, target: str = "decimal(10,2)") -> Column:
    """Numeric text rounded half up to cents; NULL when not numeric or too big.

    Casting text straight to a two-place decimal rounds half up from the
    exact text, so there is no intermediate rounding.
    """
    c, s = _col(col), strip_white_space(col)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(target)).when(_numeric_chars_only(s), s.try_cast(target))


def _has_fraction(s: Column) -> Column:
    """Whether numeric text has a digit other than 0 after the decimal point, once its exponent has moved it.

    This looks at the text, since a decimal holds only so many places.
    """
    whole = F.regexp_extract(s, r"^[+-]?(\d*)", 1)
    places = F.length(F.rtrim(F.regexp_extract(s, r"\.(\d*)", 1), F.lit("0")))
    end_zeros = F.length(whole) - F.length(F.rtrim(whole, F.lit("0")))
    shift = F.coalesce(F.regexp_extract(s, r"[eE]([+-]?\d+)$", 1).try_cast("int"), F.lit(0))
    all_zeros = end_zeros == F.length(whole)
    return F.when(places > 0, places > shift).otherwise(~all_zeros & (-shift > end_zeros))


def whole_number(col: Column | str) -> Column:
    """A whole number as bigint ('2.0' and '1e1' too); NULL when not whole or not numeric."""
    c, s = _col(col), strip_white_space(col)
    via_decimal = F.when(~_has_fraction(s), s.try_cast(_EXACT).try_cast("bigint"))
    return F.when(c.rlike(PLAIN_WHOLE), c.try_cast("bigint")).when(_numeric_chars_only(s), F.coalesce(s.try_cast("bigint"), via_decimal))
