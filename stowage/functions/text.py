"""Text cleaning for names, phones and width checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowage.functions.casts import _col

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Anything that is not a Unicode letter, a Unicode digit, an underscore or white space.
_PUNCTUATION = r"(?U)[^\p{L}\p{Nd}_\s]"
# Printable ASCII text without a space at either end, which is told much faster than Unicode white space is found.
_ASCII_STRIPPED = r"^[!-~](?:[ -~]*[!-~])?\z"


def strip_space(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space; inner space, case and accents stay."""
    c = _col(c)
    return F.when(c.rlike(_ASCII_STRIPPED), c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def clean_phone(c: Column | str) -> Column:
    """Drop punctuation, then ordinary spaces; letters, digits, '_' and tabs survive."""
    return F.replace(F.regexp_replace(_col(c), _PUNCTUATION, ""), F.lit(" "), F.lit(""))


def width(c: Column | str) -> Column:
    """Length in characters after dropping trailing spaces, as a VARCHAR(n) check counts it."""
    return F.length(F.rtrim(_col(c)))


def is_phone_shaped(c: Column | str) -> Column:
    """True for 9 or 10 ASCII digits and nothing else."""
    return _col(c).rlike(r"^[0-9]{9,10}\z")
