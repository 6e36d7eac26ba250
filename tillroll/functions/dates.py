"""Date parsing rules.

Two parsers are used on purpose. Sale dates are strict: the whole text must be
a four-digit year, a month and a day of one or two digits, separated by '-',
forming a real calendar date. Registration dates accept an ISO date or an ISO
date-time and keep only the date. Neither ever raises: bad text gives NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a strict sale date; year 0000 does not exist.
STRICT_DATE_SHAPE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Shapes accepted for registration dates: ISO date, ISO date-time.
ISO_DATE_SHAPE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_TIME_SHAPE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(col):
    return F.col(col) if isinstance(col, str) else col


def strict_ymd_date(col: Column | str) -> Column:
    """The date for strict 'yyyy-M-d' text that forms a real date, else NULL."""
    c = _col(col)
    return F.when(c.rlike(STRICT_DATE_SHAPE), c.try_cast("date"))


def iso_registration_date(col: Column | str) -> Column:
    """The date of ISO date or ISO date-time text, else NULL."""
    c = _col(col)
    return (
        F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(
            c.rlike(ISO_DATE_TIME_SHAPE),
            F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss"))),
        )
    )


def month_label(col: Column | str) -> Column:
    """Calendar month of a date as 'yyyy-MM'."""
    return F.date_format(_col(col), "yyyy-MM")
