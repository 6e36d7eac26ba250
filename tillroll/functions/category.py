"""Product category normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import strip_white_space

# Known spellings of the standard categories, keyed by lower-cased text.
CATEGORY_ALIASES = {
    "electronics": "Electronics",
    "sports": "Sports",
    "office supplies": "Office Supplies",
    "office_supplies": "Office Supplies",
}



def _col(col):
    return F.col(col) if isinstance(col, str) else col


def title_case(col: Column | str) -> Column:
    """Each maximal run of letters starts upper case and continues lower case.

    Other characters are kept, so 'home-garden' gives 'Home-Garden' and
    '3d printers' gives '3D Printers' (unlike ``initcap``, which only splits on
    spaces).
    """
    runs = F.regexp_extract_all(_col(col), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ),
        "",
    )


def strip_outer_white_space(col: Column | str) -> Column:
    return strip_white_space(col)


def normalize_category(col: Column | str, aliases: dict | None = None) -> Column:
    """Standard category for raw text whose NULL tokens are already NULL.

    NULL gives 'Unknown'; otherwise strip outer white space, look the
    lower-cased text up in ``aliases`` and fall back to title case. Text of
    spaces only becomes the empty string.
    """
    aliases = CATEGORY_ALIASES if aliases is None else aliases
    stripped = strip_outer_white_space(col)
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.when(_col(col).isNull(), F.lit("Unknown")).otherwise(
        F.coalesce(F.try_element_at(lookup, F.lower(stripped)), title_case(stripped))
    )
