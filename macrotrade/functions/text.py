"""Label clean-up and number parsing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that stand for an apostrophe or a quote mark in report labels:
# right and left single quotes, acute accent, grave accent, straight double
# quote, left and right guillemets. All become a straight apostrophe.
QUOTE_LIKE = '’‘´`"«»'

# Latin letters that look like Cyrillic ones, and the Cyrillic letters they are
# folded to: i e o a I E O A -> і е о а І Е О А.
LATIN_LOOKALIKES = "ieoaIEOA"
CYRILLIC_TWINS = "іеоаІЕОА"

# A plain decimal number: optional sign, digits with an optional dot decimal,
# optional exponent. Anything else (thousands separators, decimal commas,
# '-', 'x', 'NaN', '1d') is not a number.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Trim every kind of Unicode whitespace (tabs, no-break spaces) at both ends."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Null for null, empty or whitespace-only text; the text unchanged otherwise."""
    c = col_(c)
    return F.when(~c.rlike(r"(?U)^\s*$"), c)


def starts_with_digit(c: Column | str) -> Column:
    """True when the first non-whitespace character is a digit."""
    return col_(c).rlike(r"(?U)^\s*\d")


def squash_whitespace(c: Column | str) -> Column:
    """Runs of tab, CR, LF and space become one space, then the ends are trimmed.

    No-break spaces are kept on purpose.
    """
    return F.trim(F.regexp_replace(col_(c), "[\t\r\n ]+", " "))


def unify_quotes(c: Column | str) -> Column:
    """Every apostrophe or quote look-alike becomes a straight apostrophe."""
    return F.translate(col_(c), QUOTE_LIKE, "'" * len(QUOTE_LIKE))


def fold_homoglyphs(c: Column | str) -> Column:
    """Latin look-alike letters become their Cyrillic twins."""
    return F.translate(col_(c), LATIN_LOOKALIKES, CYRILLIC_TWINS)


def normalize_label(c: Column | str) -> Column:
    """Whitespace squash, lower case, quote unification, homoglyph fold - in that order."""
    return fold_homoglyphs(unify_quotes(F.lower(squash_whitespace(c))))


def product_code(c: Column | str) -> Column:
    """Two-character product code from the first two raw characters.

    Whitespace inside those two characters is removed and the rest left-padded
    with '0': ' 12 x' and '1 x' give '01', '101 x' gives '10'.
    """
    return F.lpad(F.regexp_replace(F.substring(col_(c), 1, 2), r"\s", ""), 2, "0")


def coerce_numeric(c: Column | str) -> Column:
    """A double when the space-trimmed text is a plain dot-decimal number, else null."""
    t = F.trim(col_(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_decimal_comma(c: Column | str, divisor: float = 1.0) -> Column:
    """Comma-decimal text to a double: commas become dots and spaces are removed.

    '1 234,5' gives 1234.5; '-', '…' and empty cells give null.
    """
    t = F.translate(col_(c), ", ", ".")
    value = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    return value / F.lit(divisor) if divisor != 1 else value
