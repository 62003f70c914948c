"""Column expressions: label clean-up, number parsing and calendar helpers."""

from macrotrade.functions.dates import (
    base_name, date_spine, extract_first_date, folder_name, month_from_name,
    month_spine, month_start_from_parts, month_start_from_period, period_from_filename,
)
from macrotrade.functions.text import (
    blank_to_null, coerce_numeric, fold_homoglyphs, normalize_label, parse_decimal_comma,
    product_code, squash_whitespace, starts_with_digit, strip_unicode, unify_quotes,
)

__all__ = [
    "base_name", "blank_to_null", "coerce_numeric", "date_spine", "extract_first_date",
    "fold_homoglyphs", "folder_name", "month_from_name", "month_spine",
    "month_start_from_parts", "month_start_from_period", "normalize_label",
    "parse_decimal_comma", "period_from_filename", "product_code", "squash_whitespace",
    "starts_with_digit", "strip_unicode", "unify_quotes",
]
