"""Unit size text such as ``10x12x8 (WxLxH)`` to width, length and height.

The legend after the values names the axis of each value, so any axis order
works: ``8x10x12 (HxWxL)`` is width 10, length 12, height 8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowage.functions.casts import PLAIN_DECIMAL, _col


def normalise_size(c: Column | str) -> Column:
    """One pass of two spaces to one, drop parentheses, upper-case, strip surrounding space."""
    s = F.replace(_col(c), F.lit("  "), F.lit(" "))
    s = F.translate(s, "()", "")
    s = F.upper(s)
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def size_parts(c: Column | str) -> Column:
    """Split normalised size text on single spaces; each token split on 'X'."""
    return F.transform(F.split(normalise_size(c), " "), lambda t: F.split(t, "X"))


def _axis(parts: Column, letter: str) -> Column:
    values = F.get(parts, 0)
    legend = F.get(parts, 1)
    pos = F.array_position(legend, F.lit(letter)).cast("int")
    raw = F.when(pos > 0, F.get(values, pos - 1))
    return F.when(raw.rlike(PLAIN_DECIMAL), raw).try_cast("double")


def unit_dimensions(c: Column | str) -> Column:
    """Struct of width, length and height (DOUBLE, NULL when unresolved) for a size text."""

    def axes(parts: Column) -> Column:
        return F.struct(
            _axis(parts, "W").alias("unitwidth"),
            _axis(parts, "L").alias("unitlength"),
            _axis(parts, "H").alias("unitheight"),
        )

    # Inside ``transform`` the text is taken apart once, not once per axis.
    return F.transform(F.array(size_parts(c)), axes)[0]


def dimensions_resolved(size: Column | str, dims: Column | str) -> Column:
    """A NULL size is fine; otherwise all three dimensions must be present."""
    size, dims = _col(size), _col(dims)
    return size.isNull() | F.forall(
        F.array(dims), lambda d: d["unitwidth"].isNotNull() & d["unitlength"].isNotNull() & d["unitheight"].isNotNull()
    )
