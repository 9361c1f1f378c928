"""Mixed-format date text to TIMESTAMP_NTZ, and invoice due dates.

Each layout is matched against the whole text with a regular expression, written
anew as ``year-month-day`` and cast to TIMESTAMP_NTZ, which yields NULL for impossible
dates such as 2025-02-30.  The cast never goes through a time zone, so no
daylight-saving shift can occur whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowage.functions.casts import _col

# Date layouts accepted in rent-roll text, tried in this order; month comes first when ambiguous.
DATE_PATTERNS = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d MMM yyyy",
    "yyyy-M-d H:mm:ss",
    "yyyy-M-d'T'H:mm:ss",
    "M/d/yyyy H:mm",
)

# English month abbreviations and full names, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

_N = "([0-9]{1,2})"     # one- or two-digit month, day or hour
_Y = "([0-9]{4})"       # four-digit year
_MS = "([0-5][0-9])"    # two-digit minute or second
_WORD3 = "([A-Za-z]{3})"
_WORD = "([A-Za-z]+)"

# layout -> (whole-text regex up to \z, as $ would let a line break follow; its groups in year-month-day order)
_LAYOUTS = {
    "yyyy-M-d": (f"^{_Y}-{_N}-{_N}\\z", "$1-$2-$3"),
    "M/d/yyyy": (f"^{_N}/{_N}/{_Y}\\z", "$3-$1-$2"),
    "d/M/yyyy": (f"^{_N}/{_N}/{_Y}\\z", "$3-$2-$1"),
    "yyyy/M/d": (f"^{_Y}/{_N}/{_N}\\z", "$1-$2-$3"),
    "yyyyMMdd": ("^([0-9]{4})([0-9]{2})([0-9]{2})\\z", "$1-$2-$3"),
    "yyyy-M-d H:mm:ss": (f"^{_Y}-{_N}-{_N} {_N}:{_MS}:{_MS}\\z", "$1-$2-$3 $4:$5:$6"),
    "yyyy-M-d'T'H:mm:ss": (f"^{_Y}-{_N}-{_N}T{_N}:{_MS}:{_MS}\\z", "$1-$2-$3 $4:$5:$6"),
    "M/d/yyyy H:mm": (f"^{_N}/{_N}/{_Y} {_N}:{_MS}\\z", "$3-$1-$2 $4:$5"),
}
# layout with a month's name -> (whole-text regex, the groups of year, month and day, month names)
_NAMED_LAYOUTS = {
    "MMM d, yyyy": (f"^{_WORD3} {_N}, {_Y}\\z", (3, 1, 2), MONTH_ABBREVIATIONS),
    "MMMM d, yyyy": (f"^{_WORD} {_N}, {_Y}\\z", (3, 1, 2), MONTH_NAMES),
    "d MMM yyyy": (f"^{_N} {_WORD3} {_Y}\\z", (3, 2, 1), MONTH_ABBREVIATIONS),
}


def _month_number(name: Column, names: tuple[str, ...]) -> Column:
    pos = F.array_position(F.array(*[F.lit(n.lower()) for n in names]), F.lower(name)).cast("int")
    return F.when(pos > 0, pos)


def parse_with(c: Column | str, pattern: str) -> Column:
    """TIMESTAMP_NTZ when the whole text has this layout and is a real date and time, else NULL."""
    c = _col(c)
    if pattern in _NAMED_LAYOUTS:
        regex, groups, names = _NAMED_LAYOUTS[pattern]
        year, month, day = (F.regexp_extract(c, regex, group) for group in groups)
        text = F.concat(year, F.lit("-"), _month_number(month, names).cast("string"), F.lit("-"), day)
    else:
        regex, ordered = _LAYOUTS[pattern]
        text = F.regexp_replace(c, regex, ordered)
    return F.when(c.rlike(regex), text.try_cast("timestamp_ntz"))


def parse_date(c: Column | str, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """First layout, in order, that reads the text; NULL for NULL or unreadable text.

    The layouts are tried inside ``transform``, over an array of one text.  Written out
    side by side they make a generated method too long for the JVM to compile, and
    every column beside them would be computed several times slower.
    """
    return F.transform(F.array(_col(c)), lambda text: F.coalesce(*[parse_with(text, p) for p in patterns]))[0]


def date_pattern(c: Column | str, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Name of the first layout that reads the text, 'null' for NULL, else 'unreadable'."""
    c = _col(c)
    out = F.when(c.isNull(), F.lit("null"))
    for p in patterns:
        out = out.when(parse_with(c, p).isNotNull(), F.lit(p))
    return out.otherwise(F.lit("unreadable"))


def next_month_start(ts: Column | str) -> Column:
    """First day of the calendar month after ``ts``, time of day kept, even from a 1st."""
    ts = _col(ts)
    month_start = ts - F.make_dt_interval(F.day(ts) - F.lit(1))
    return F.timestamp_add("MONTH", F.lit(1), month_start)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_as_instant(ts: Column | str) -> Column:
    """TIMESTAMP_NTZ wall time read as a UTC instant (TIMESTAMP), exactly and whatever the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts)))


def instant_as_ntz(ts: Column | str) -> Column:
    """Inverse of :func:`ntz_as_instant`: a TIMESTAMP back to its UTC wall time as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())
