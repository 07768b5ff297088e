"""Column functions for cleaning, typing and enriching captured rows.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a header CSV reader treats as missing, compared exactly.
NULL_TOKENS = ("", "NA", "N/A", "null", "None")

# A plain decimal number: optional sign, digits, optional point with digits,
# surrounded by optional spaces.  Thousands separators, exponents and inner
# spaces are not numbers.
NUMBER_PATTERN = r"^ *([+-]?)([0-9]+)(\.([0-9]+))? *\z"

# Band bounds: a value below the first bound gets the first label, below the
# second the second label, anything else (NULL included) the last label.
PRICE_BANDS = ((10, "Low"), (100, "Medium"), (None, "High"))
AMOUNT_BANDS = ((100, "Small"), (1000, "Medium"), (None, "Large"))

MAX_TEXT_LENGTH = 255


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL for a missing cell or one of the missing-value tokens; other text unchanged."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def is_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number (spaces around it allowed)."""
    return _col(c).rlike(NUMBER_PATTERN)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a plain whole number (leading zeros allowed)."""
    return _col(c).rlike(r"^ *[+-]?[0-9]+ *\z")


def _rounded_number(c: Column, scale: int) -> Column:
    """The number in ``c`` rounded half away from zero to ``scale`` places.

    Only the digit after the last kept place decides the rounding, so the text
    is cut to ``scale + 1`` fraction digits before an exact decimal cast; no
    double rounding can happen.  NULL when the text is not a plain number or is
    too large for any target type.
    """
    keep = scale + 1
    cut = F.regexp_replace(c, r"^ *([+-]?)([0-9]+)(?:\.([0-9]{1,%d})[0-9]*)? *\z" % keep, "$1$2.$3")
    return F.round(F.when(is_number(c), cut).try_cast(f"decimal(38,{keep})"), scale)


def text_to_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Lenient text to ``decimal(precision, scale)``: rounded half away from zero,
    NULL when the text is not a plain number or the rounded value does not fit."""
    c = _col(c)
    rounded = _rounded_number(c, scale)
    limit = 10 ** (precision - scale)
    return F.when(F.abs(rounded) < F.lit(limit), rounded.cast(f"decimal({precision},{scale})"))


def decimal_text_invalid(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """True when a non-NULL cell cannot become ``decimal(precision, scale)``."""
    c = _col(c)
    return c.isNotNull() & text_to_decimal(c, precision, scale).isNull()


def text_to_int(c: Column | str) -> Column:
    """Text to a 32-bit integer, rounding a fraction half away from zero; NULL if
    the text is not a plain number or the result is outside the 32-bit range."""
    c = _col(c)
    rounded = _rounded_number(c, 0)
    return F.when((rounded >= F.lit(-(2 ** 31))) & (rounded <= F.lit(2 ** 31 - 1)), rounded.cast("int"))


def long_to_int(c: Column | str) -> Column:
    """A 64-bit id narrowed to int, NULL when it does not fit."""
    c = _col(c)
    return F.when((c >= F.lit(-(2 ** 31))) & (c <= F.lit(2 ** 31 - 1)), c.cast("int"))


def text_too_long(c: Column | str, limit: int = MAX_TEXT_LENGTH) -> Column:
    """True when the text has more than ``limit`` Unicode code points."""
    return F.length(_col(c)) > F.lit(limit)


def band(c: Column | str, bands: Sequence[tuple]) -> Column:
    """Label from strict upper bounds; values past every bound, and NULL, take the last label."""
    c = _col(c)
    expr = None
    for bound, label in bands:
        if bound is None:
            return expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_category(c: Column | str) -> Column:
    """Low below 10, Medium below 100, otherwise High (NULL prices are High)."""
    return band(c, PRICE_BANDS)


def amount_category(c: Column | str) -> Column:
    """Small below 100, Medium below 1000, otherwise Large (NULL amounts are Large)."""
    return band(c, AMOUNT_BANDS)


def is_usd(c: Column | str) -> Column:
    """Case-sensitive equality with 'USD'; NULL stays NULL."""
    return _col(c) == F.lit("USD")


def email_domain(c: Column | str) -> Column:
    """All text after the first '@', case kept; '' when there is none; NULL stays NULL."""
    c = _col(c)
    at = F.instr(c, "@")
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(at == 0, F.lit("")) \
        .otherwise(c.substr(at + 1, F.length(c)))


def name_length(c: Column | str) -> Column:
    """Length in Unicode code points, trailing spaces included."""
    return F.length(_col(c))


def is_well_formed_currency(c: Column | str) -> Column:
    """Exactly three ASCII upper-case letters; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), c.rlike(r"^[A-Z]{3}\z"))


def normalize_key(c: Column | str) -> Column:
    """Leading and trailing white space removed, then Unicode lower case."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def decimal_text(c: Column | str) -> Column:
    """Decimal carried as exact text with its scale, e.g. 800.00 -> '800.00'."""
    return _col(c).cast("string")


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    ts = _col(ts)
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC ('YYYY-MM-DD HH:MM:SS')."""
    return F.lit(f"{text}+00:00").cast("timestamp")
