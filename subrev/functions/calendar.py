"""Calendar expressions in UTC.

A timestamp's UTC day is taken from its epoch microseconds, so results never
depend on ``spark.sql.session.timeZone``.  Months are handled as integer
month indexes (``year * 12 + month - 1``), which makes calendar offsets plain
subtraction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_label(day) -> Column:
    """``yyyy-MM-dd`` label of a date."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def month_label(day) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def month_start(day) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(day), "month")


def month_index(day) -> Column:
    """Months since year 0 (``year * 12 + month - 1``); offsets are differences."""
    d = _col(day)
    return F.year(d) * 12 + F.month(d) - 1


def month_from_index(idx) -> Column:
    """First day of the month with the given month index."""
    i = _col(idx)
    return F.make_date(F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"), F.lit(1))


def utc_micros_before(ts, when: dt.datetime) -> Column:
    """True when ``ts`` is strictly before the UTC instant ``when``."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    micros = int((when - epoch) / dt.timedelta(microseconds=1))
    return F.unix_micros(_col(ts)) < F.lit(micros)
