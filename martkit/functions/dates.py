"""Date parsing and labelling expressions.

Text dates are parsed only when the whole text fits a layout, so a guard regex
runs before ``try_to_date`` (which alone would accept three-digit months and
other near misses). ``try_to_date`` returns NULL for days that do not exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient layouts tried in order: (whole-text pattern, Spark datetime format).
LENIENT_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z", "yyyy/M/d"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "M-d-yyyy"),
]

_MM = "(0[1-9]|1[0-2])"
_DD = "(0[1-9]|[12][0-9]|3[01])"
# Strict layouts: two-digit month 01-12 and day 01-31, four-digit year.
STRICT_LAYOUTS = [
    (rf"^[0-9]{{4}}-{_MM}-{_DD}\z", "yyyy-MM-dd"),
    (rf"^[0-9]{{4}}/{_MM}/{_DD}\z", "yyyy/MM/dd"),
    (rf"^{_MM}-{_DD}-[0-9]{{4}}\z", "MM-dd-yyyy"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_layouts(c, layouts) -> Column:
    """The date from the first layout whose pattern matches the whole text and
    that names a real calendar day; NULL otherwise."""
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(p), F.try_to_date(c, f)) for p, f in layouts])


def lenient_date(c) -> Column:
    return parse_date_layouts(c, LENIENT_LAYOUTS)


def strict_date(c) -> Column:
    return parse_date_layouts(c, STRICT_LAYOUTS)


def strict_layout_match(c) -> Column:
    """True when the text fits one of the strict layouts (real day or not)."""
    c = _col(c)
    cond = None
    for p, _ in STRICT_LAYOUTS:
        cond = c.rlike(p) if cond is None else (cond | c.rlike(p))
    return cond


def month_label(c) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start_label(c) -> Column:
    """'yyyy-MM-01' label of a date."""
    return F.date_format(_col(c), "yyyy-MM-01")


def date_key(c) -> Column:
    """The date as the integer yyyymmdd."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
