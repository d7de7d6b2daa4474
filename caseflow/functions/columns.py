"""Column expressions shared by every report.

The source system compares text ignoring letter case and surrounding blanks,
and the data relies on that (``Yes``/``yes``, ``CHD``/``chd ``).  Every
comparison, grouping and join on a label therefore goes through :func:`norm`.
All helpers return plain Spark ``Column`` expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]
DateLike = Union[Column, _dt.date, str]


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dlit(d: DateLike) -> Column:
    """A date literal (or pass a column through)."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def norm(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased text: the comparison form of a label."""
    return F.lower(F.trim(col(c)))


def label(c: ColumnOrName, missing: str = "missing") -> Column:
    """Normalised label, ``missing`` when NULL or blank."""
    x = norm(c)
    return F.when(x.isNull() | (x == ""), F.lit(missing)).otherwise(x)


def label_null_only(c: ColumnOrName, missing: str = "missing") -> Column:
    """Normalised label, ``missing`` only when NULL (blank stays blank)."""
    return F.coalesce(norm(c), F.lit(missing))


def is_(c: ColumnOrName, value: str) -> Column:
    """Case- and blank-insensitive equality with a literal; NULL is false."""
    return F.coalesce(norm(c) == F.lit(value.strip().lower()), F.lit(False))


def contains(c: ColumnOrName, *needles: str) -> Column:
    """Case-insensitive substring test for any of ``needles``; NULL is false."""
    x = F.lower(col(c))
    out = None
    for n in needles:
        t = F.coalesce(x.contains(n.lower()), F.lit(False))
        out = t if out is None else (out | t)
    return out


def starts_with(c: ColumnOrName, prefix: str) -> Column:
    return F.coalesce(F.lower(F.trim(col(c))).startswith(prefix.lower()), F.lit(False))


def is_yes(c: ColumnOrName) -> Column:
    return is_(c, "yes")


def blank(c: ColumnOrName) -> Column:
    """NULL or only blanks."""
    return col(c).isNull() | (F.trim(col(c)) == "")


def overlaps(start: ColumnOrName, end: ColumnOrName, t1: DateLike, t2: DateLike) -> Column:
    """Open-ended interval overlap with the inclusive window [t1, t2]."""
    s, e = col(start), col(end)
    return (s.isNull() | (s <= dlit(t2))) & (e.isNull() | (e >= dlit(t1)))


def in_window(c: ColumnOrName, t1: DateLike, t2: DateLike) -> Column:
    """Date within the inclusive window; NULL is false."""
    x = col(c)
    return F.coalesce((x >= dlit(t1)) & (x <= dlit(t2)), F.lit(False))


def whole_months(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Whole calendar months from ``a`` to ``b``.

    Calendar months, less one when ``b``'s day of month is before ``a``'s (and
    symmetric for negative spans).  Plain integer arithmetic, so Jan 31 to
    Feb 29 is 0 months.
    """
    a, b = col(a), col(b)
    m = (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    return (
        m
        - F.when((b >= a) & (F.dayofmonth(b) < F.dayofmonth(a)), 1).otherwise(0)
        + F.when((b < a) & (F.dayofmonth(b) > F.dayofmonth(a)), 1).otherwise(0)
    ).cast("int")


def whole_years(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Whole calendar years from ``a`` to ``b`` (truncated toward zero)."""
    return (whole_months(a, b) / 12).cast("int")


def days_between(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Days from ``a`` to ``b`` (``b - a``)."""
    return F.datediff(col(b), col(a))


def short_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name") -> Column:
    """First name, a space, the last initial and a full stop; NULL if a part is NULL."""
    return F.concat(F.trim(col(first)), F.lit(" "), F.substring(F.trim(col(last)), 1, 1), F.lit("."))


def sorted_list(values: Column, sep: str = ", ") -> Column:
    """Sorted, distinct values of an array joined by ``sep``; NULL when empty."""
    return F.nullif(F.array_join(F.array_sort(F.array_distinct(values)), sep), F.lit(""))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def count_distinct_if(cond: Column, c: ColumnOrName = "participant_id") -> Column:
    """``count(DISTINCT CASE WHEN cond THEN c END)``."""
    return F.count_distinct(F.when(cond, col(c)))


def long_count(c: Column) -> Column:
    return c.cast("bigint")
