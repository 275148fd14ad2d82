"""Date expressions that do not depend on the session time zone.

``utc_date`` derives the UTC calendar day from the instant itself, so a
session set to another zone still buckets events by UTC day.  Range filters
are expressed twice: as a timestamp interval on the raw column, which
Catalyst pushes into the Parquet scan (row groups outside the range are
skipped), and as the exact day test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
ISO_DAY = "yyyy-MM-dd"


def as_date(value: str | dt.date) -> dt.date:
    """Parse a ``yyyy-MM-dd`` parameter, or pass a date through."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def day_range_filter(ts: Column | str, start, end) -> Column:
    """True when the UTC date of ``ts`` lies in ``[start, end]``.

    Null timestamps are never inside.  The half-open instant interval is
    what reaches the Parquet reader as pushed filters.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = utc_midnight(as_date(start))
    hi = utc_midnight(as_date(end) + dt.timedelta(days=1))
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def in_days(df, ts: str, start, end) -> Column:
    """``day_range_filter`` for a DataFrame, plus the same bound on its
    ``event_date`` column when it has one.

    The event store is partitioned by ``event_date`` (the UTC date of
    ``timestamp``), so the extra, equivalent predicate lets Spark skip whole
    date folders instead of only row groups.
    """
    cond = day_range_filter(ts, start, end)
    if "event_date" in df.columns:
        cond = cond & F.col("event_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    return cond


def well_formed_date(text: Column | str) -> Column:
    """Parse strict ``yyyy-MM-dd`` text; anything else gives NULL.

    Exactly ten characters, four-digit year, two-digit month and day, and a
    real calendar date.  Spaces, other separators, time suffixes and
    impossible dates such as ``2026-02-30`` are all rejected.
    """
    c = F.col(text) if isinstance(text, str) else text
    shape = (F.length(c) == 10) & c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shape, F.try_to_date(c, ISO_DAY))


def strict_date(text: Column | str, what: str = "date") -> Column:
    """Parse strict ``yyyy-MM-dd`` text and fail the job on malformed input.

    NULL stays NULL; any other value that ``well_formed_date`` rejects
    raises an error naming the offending text.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = well_formed_date(c)
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(
                F.lit(f"malformed {what}: '"), c, F.lit("'"))).cast("date")))


def trailing_bounds(days: int, go_back: int = 1,
                    as_of: str | dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The window ``[as_of - go_back - days, as_of - go_back]``.

    Its ends are ``days`` apart, so it holds ``days + 1`` dates.  With no
    ``as_of`` it is anchored on today's UTC date.
    """
    if days < 0 or go_back < 0:
        raise ValueError("days and go_back must not be negative")
    anchor = as_date(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc).date()
    end = anchor - dt.timedelta(days=go_back)
    return end - dt.timedelta(days=days), end


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Parse a ``[start, end]`` parameter pair and reject a reversed range."""
    lo, hi = as_date(start), as_date(end)
    if hi < lo:
        raise ValueError(f"reversed date range: {lo} > {hi}")
    return lo, hi
