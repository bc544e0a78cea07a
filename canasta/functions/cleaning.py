"""Typing and cleaning expressions for raw store lines.

All of them are built-in Spark expressions, so they run inside
whole-stage code generation and work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A purchase date as written in the store files, after trimming white space.
ISO_DATE_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})\s*$"
# A product token: a maximal run of non-blank characters that is all digits.
DIGIT_TOKEN_PATTERN = r"(?<!\S)\d+(?!\S)"
# Label of units whose product reaches no named category.
UNCATEGORIZED = "SIN CATEGORIA"
# Label of the remainder slice of a category pie.
OTHERS = "OTRAS"


def parse_iso_date(c: Column | str, trim: bool = True) -> Column:
    """The date when the text (optionally trimmed) is exactly yyyy-MM-dd
    and a real calendar day, else null."""
    c = F.col(c) if isinstance(c, str) else c
    if trim:
        text = F.regexp_extract(c, ISO_DATE_PATTERN, 1)
    else:
        text = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def digits_to_long(c: Column | str) -> Column:
    """The text as a bigint when it is digits only, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\d+$"), c.try_cast("bigint"))


def integer_field(c: Column | str, type_name: str = "bigint") -> Column:
    """A delimited text field as an integer when it is an optionally signed
    run of digits that fits ``type_name``, else null (empty fields too)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast(type_name))


def product_ids(c: Column | str) -> Column:
    """Digit-only tokens of a white-space separated product list, as bigint,
    in input order with repeats kept; null or blank text gives []."""
    c = F.col(c) if isinstance(c, str) else c
    tokens = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(DIGIT_TOKEN_PATTERN), 0)
    return F.array_compact(F.transform(tokens, lambda t: t.try_cast("bigint")))


def all_tokens(c: Column | str) -> Column:
    """Every non-blank token of a product list (null text gives [])."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"\S+"), 0)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
