"""Time buckets for velocity metrics.

Widths follow the frequency strings analysts already use: ``1H``, ``7H``,
``30min``, ``D``, ``W`` (weeks ending Sunday), ``M``, ``Q`` and ``Y``
(calendar months, quarters and years), each with an optional count.
Fixed widths that divide a day are aligned to midnight, which the epoch
alignment of ``F.window`` already gives; other fixed widths are anchored at
midnight of the earliest day in the data, read once as a scalar subquery.
Of several weeks, months, quarters or years together, the first bucket ends
with the week (month, ...) of the earliest row and the others follow without a gap.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS_US = {
    "s": 1_000_000,
    "min": 60_000_000,
    "t": 60_000_000,
    "h": 3_600_000_000,
    "d": 86_400_000_000,
}
_DAY_US = 86_400_000_000


#: Months of the calendar periods.
_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_PERIODS = {"w": "week", "w-sun": "week", "m": "month", "me": "month", "q": "quarter", "qe": "quarter", "y": "year", "ye": "year", "a": "year"}


@dataclass(frozen=True)
class Width:
    """A bucket width: a fixed number of microseconds, or ``count`` calendar periods."""

    kind: str  # "fixed", "week", "month", "quarter" or "year"
    micros: int = 0
    count: int = 1

    @property
    def label(self) -> str:
        return "window_start" if self.kind == "fixed" else f"{self.kind}_end"


def parse_width(freq: str) -> Width:
    """Read a frequency string such as ``1H``, ``15min``, ``2W`` or ``Q``."""
    m = re.fullmatch(r"\s*(\d*)\s*([A-Za-z-]+)\s*", freq)
    if not m:
        raise ValueError(f"unsupported time window {freq!r}")
    count = int(m.group(1) or 1)
    unit = m.group(2).lower()
    if count <= 0:
        raise ValueError(f"time window must be positive: {freq!r}")
    if unit in _PERIODS:
        return Width(_PERIODS[unit], count=count)
    if unit not in _UNITS_US:
        raise ValueError(f"unsupported time window unit in {freq!r}")
    return Width("fixed", count * _UNITS_US[unit])


def week_end(ts: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week of ``ts``."""
    return F.date_sub(F.next_day(F.to_date(ts), "Mon"), 1)


def month_end(ts: Column) -> Column:
    """The last day of the calendar month of ``ts``."""
    return F.last_day(F.to_date(ts))


def month_start(d: Column) -> Column:
    """The first day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(d), "month")


def period_end(ts: Column, kind: str) -> Column:
    """The last day of the week, month, quarter or year of ``ts``."""
    if kind == "week":
        return week_end(ts)
    return F.last_day(F.add_months(F.trunc(F.to_date(ts), kind), _MONTHS[kind] - 1))


def bucket_label(df: DataFrame, ts: str, width: Width) -> Column:
    """The bucket of each row's ``ts``: its first moment, or the last day of calendar periods.

    ``df`` holds the rows whose earliest one buckets are counted from, where that matters.
    """
    t = F.col(ts)
    if width.kind == "fixed" and _DAY_US % width.micros == 0:
        return F.window(t, f"{width.micros} microseconds").start
    if width.kind != "fixed" and width.count == 1:
        return period_end(t, width.kind)
    if width.kind != "fixed":
        first, own = period_end(df.select(F.min(t)).scalar(), width.kind), period_end(t, width.kind)
        if width.kind == "week":
            days = 7 * width.count
            return F.date_add(first, (F.ceil(F.datediff(own, first) / days) * days).cast("int"))
        months = _MONTHS[width.kind] * width.count
        apart = 12 * (F.year(own) - F.year(first)) + F.month(own) - F.month(first)
        return F.last_day(F.add_months(first, (F.ceil(apart / months) * months).cast("int")))
    origin = df.select(F.min(F.to_date(t)).cast("timestamp_ntz")).scalar()
    offset = F.timestamp_diff("MICROSECOND", origin, t)
    steps = F.floor(offset / F.lit(width.micros)).cast("long")
    return F.timestamp_add("MICROSECOND", steps * F.lit(width.micros), origin)
