"""Corrections of values that are only written unusually: ``105.0``, ``$1,200.00``, ``10x12x8 ft``.

Each function returns the text unchanged where it can't be read for certain, so a
strict cast behind it still faults such a value.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowage.functions.casts import _col
from stowage.functions.dimensions import dimensions_resolved, unit_dimensions

ZERO_FRACTION = r"(?U)^(\s*[+-]?[0-9]+)\.0+(\s*)$"
# An amount with a dollar sign right before its first digit, commas between thousands, or both.
WRITTEN_AMOUNT = r"(?U)^\s*[+-]?\$?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]+)?\s*$"

# White space that does not part two digits.
LOOSE_SPACE = r"(?U)(?<![0-9\s])\s++|\s++(?![0-9])"
_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_LEGENDS = "|".join("X".join(axes) for axes in permutations("WLH"))
SIZE_TEXT = rf"^({_NUMBER}X{_NUMBER}X{_NUMBER})(?:FT)?({_LEGENDS})?$"


def repaired_number(c: Column | str) -> Column:
    """Drop a fraction of zeros: ``105.0`` gives ``105``."""
    return F.regexp_replace(_col(c), ZERO_FRACTION, "$1$2")


def repaired_amount(c: Column | str) -> Column:
    """Drop a dollar sign and thousands commas: ``$1,200.00`` gives ``1200.00``, ``12,00`` stays."""
    c = _col(c)
    return F.when(c.rlike(WRITTEN_AMOUNT), F.translate(c, "$,", "")).otherwise(c)


def repaired_size(c: Column | str) -> Column:
    """Write a size that can't be read as values and legend; without a legend the order is width, length, height.

    Sizes that can be read stay as they are.
    """
    c = _col(c)
    # Parentheses count as white space, so that they part digits too.
    text = F.upper(F.regexp_replace(F.translate(c, "()", "  "), LOOSE_SPACE, ""))
    legend = F.regexp_extract(text, SIZE_TEXT, 2)
    written = F.concat_ws(" ", F.regexp_extract(text, SIZE_TEXT, 1), F.when(legend != "", legend).otherwise("WXLXH"))
    return F.when(~dimensions_resolved(c, unit_dimensions(c)) & text.rlike(SIZE_TEXT), written).otherwise(c)
