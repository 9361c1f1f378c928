"""Strict text-to-number casts and money conformance.

A strict cast accepts surrounding white space, an optional sign and ASCII
digits (plus an optional fraction for decimals) and nothing else.  Anything
else gives NULL, so a caller can tell a failed cast (non-empty text, NULL
result) from a missing value.  All of it stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes of the strict casts; (?U) makes \s match Unicode white space.
INTEGER_TEXT = r"(?U)^\s*([+-]?[0-9]+)\s*$"
DECIMAL_TEXT = r"(?U)^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"

MONEY_TYPE = "decimal(10,2)"
MONEY_LIMIT = 100000000  # |amount| must stay below 10^8 to fit DECIMAL(10,2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; white space is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def _number_text(c: Column | str, plain: str, spaced: str) -> Column:
    """The number a text holds, without the white space around it; NULL for any other text.

    Nearly all texts are plain numbers, which are told by a much faster expression than white space is.
    """
    c = _col(c)
    number = F.regexp_extract(c, spaced, 1)
    return F.when(c.rlike(plain), c).when(number != "", number)


def strict_int(c: Column | str) -> Column:
    """Text to INT: optional white space, optional sign, digits; else NULL (incl. overflow)."""
    return _number_text(c, PLAIN_INTEGER, INTEGER_TEXT).try_cast("int")


def strict_bigint(c: Column | str) -> Column:
    return _number_text(c, PLAIN_INTEGER, INTEGER_TEXT).try_cast("bigint")


def strict_double(c: Column | str) -> Column:
    """Text to DOUBLE: optional white space and sign, digits, optional fraction; else NULL."""
    return _number_text(c, PLAIN_DECIMAL, DECIMAL_TEXT).try_cast("double")


def cast_failed(source: Column | str, result: Column | str) -> Column:
    """True when the source holds non-empty text but the cast gave NULL."""
    source, result = _col(source), _col(result)
    return F.coalesce(source != F.lit(""), F.lit(False)) & result.isNull()


def rounded_money(c: Column | str) -> Column:
    """Round a double half away from zero to 2 decimals (exact decimal result, wide type)."""
    return F.round(_col(c).try_cast("decimal(38,10)"), 2)


def money(c: Column | str) -> Column:
    """Conform a double to DECIMAL(10,2): rounded half away from zero, NULL when it does not fit."""
    return rounded_money(c).try_cast(MONEY_TYPE)


def money_out_of_range(c: Column | str) -> Column:
    """True when a non-NULL double does not fit DECIMAL(10,2) after rounding.

    Only amounts near the limit or beyond it are rounded: no other can reach it.
    """
    c = _col(c)
    r = rounded_money(c)
    near = ~(F.abs(c) < F.lit(MONEY_LIMIT - 1))
    return c.isNotNull() & near & (r.isNull() | (F.abs(r) >= F.lit(MONEY_LIMIT)))


def double_text(c: Column | str) -> Column:
    """Render a double as plain decimal text ('100000000.0', '1.5'), never in E-notation."""
    c = _col(c)
    dec = c.try_cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(dec, r"0+$", "")
    plain = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(dec.isNull(), c.cast("string")).otherwise(plain)
