"""Column expressions for the cleaning rules; all run inside the JVM."""

from tillroll.functions.nulls import NULL_TOKENS, null_if_token
from tillroll.functions.email import EMAIL_PATTERN, email_is_valid
from tillroll.functions.dates import (
    iso_registration_date,
    strict_ymd_date,
    month_label,
)
from tillroll.functions.category import CATEGORY_ALIASES, normalize_category, title_case
from tillroll.functions.numbers import (
    decimal_text_to_cents,
    strip_white_space,
    whole_number,
)
from tillroll.functions.money import half_up_mean, half_even_2, value_segment

__all__ = [
    "NULL_TOKENS",
    "null_if_token",
    "EMAIL_PATTERN",
    "email_is_valid",
    "iso_registration_date",
    "strict_ymd_date",
    "month_label",
    "CATEGORY_ALIASES",
    "normalize_category",
    "title_case",
    "decimal_text_to_cents",
    "strip_white_space",
    "whole_number",
    "half_up_mean",
    "half_even_2",
    "value_segment",
]
