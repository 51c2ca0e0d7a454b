"""Calendar parts of instants and the lake folders of load periods.

The change lake is laid out as ``<table>/yyyy/MM/dd/HH/`` by landing hour
(UTC).  An incremental load reads the folders of the current period and the
periods before it.  Steps follow the calendar: the hour before midnight is
23:00 of the previous day, the month before January is December.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

CADENCES = ("hourly", "daily", "monthly", "yearly")


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant as UTC wall-clock time, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_utc_timestamp(ts, F.current_timezone())


def hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour an instant falls in."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_timestamp(ts) / 3600) * 3600)


def iso_time(text: Column | str) -> Column:
    """The instant of a UTC time written as ``yyyy-MM-ddTHH:mm:ss``; any other text gives NULL."""
    text = F.col(text) if isinstance(text, str) else text
    exact = text.rlike(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z")
    return F.when(exact, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def hour_folder(ts: Column | str) -> Column:
    """``yyyy/MM/dd/HH`` of the UTC hour an instant falls in."""
    return F.date_format(utc_wall_clock(ts), "yyyy/MM/dd/HH")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Folder labels of an instant's hour and of the periods before it.

    Keys: ``folder`` (its hour), ``prev_hour``, ``prev_day`` (``yyyy/MM/dd``),
    ``prev_month`` (``yyyy/MM``) and ``prev_year`` (``yyyy``).
    """
    wall = F.date_trunc("hour", utc_wall_clock(ts))
    return {
        "folder": F.date_format(wall, "yyyy/MM/dd/HH"),
        "prev_hour": F.date_format(wall - F.expr("INTERVAL 1 HOUR"), "yyyy/MM/dd/HH"),
        "prev_day": F.date_format(F.date_sub(F.to_date(wall), 1), "yyyy/MM/dd"),
        "prev_month": F.date_format(F.add_months(F.to_date(wall), -1), "yyyy/MM"),
        "prev_year": F.date_format(F.add_months(F.to_date(wall), -12), "yyyy"),
    }


def _as_utc(as_of: datetime) -> datetime:
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def _shift_months(moment: datetime, months: int) -> datetime:
    index = moment.year * 12 + moment.month - 1 + months
    return moment.replace(year=index // 12, month=index % 12 + 1, day=1)


def period_start(as_of: datetime, cadence: str) -> datetime:
    """Start of the period (UTC) that ``as_of`` falls in."""
    t = _as_utc(as_of).replace(minute=0, second=0, microsecond=0)
    if cadence == "hourly":
        return t
    if cadence == "daily":
        return t.replace(hour=0)
    if cadence == "monthly":
        return t.replace(day=1, hour=0)
    if cadence == "yearly":
        return t.replace(month=1, day=1, hour=0)
    raise ValueError(f"unknown cadence {cadence!r}; expected one of {CADENCES}")


def step_period(start: datetime, cadence: str, steps: int) -> datetime:
    """``start`` moved by ``steps`` whole periods (negative moves back)."""
    if cadence == "hourly":
        return start + timedelta(hours=steps)
    if cadence == "daily":
        return start + timedelta(days=steps)
    if cadence == "monthly":
        return _shift_months(start, steps)
    if cadence == "yearly":
        return start.replace(year=start.year + steps)
    raise ValueError(f"unknown cadence {cadence!r}; expected one of {CADENCES}")


def period_pattern(start: datetime, cadence: str) -> str:
    """The folder glob of one period below a table root."""
    if cadence == "hourly":
        return start.strftime("%Y/%m/%d/%H")
    if cadence == "daily":
        return start.strftime("%Y/%m/%d") + "/*"
    if cadence == "monthly":
        return start.strftime("%Y/%m") + "/*/*"
    if cadence == "yearly":
        return start.strftime("%Y") + "/*/*/*"
    raise ValueError(f"unknown cadence {cadence!r}; expected one of {CADENCES}")


def load_window_patterns(as_of: datetime, cadence: str, lookback: int = 1) -> list[str]:
    """Folder globs a load as of ``as_of`` reads: ``lookback`` earlier periods and the current one.

    Whole days, months and years inside the window get one glob each, so a
    load after a long outage lists few globs and exactly the same folders.
    """
    current = period_start(as_of, cadence)
    at, end = step_period(current, cadence, -lookback), step_period(current, cadence, 1)
    coarsest_first = CADENCES[CADENCES.index(cadence) :][::-1]
    patterns = []
    while at < end:
        period = next(c for c in coarsest_first if at == period_start(at, c) and step_period(at, c, 1) <= end)
        patterns.append(period_pattern(at, period))
        at = step_period(at, period, 1)
    return patterns


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour (also right for non-hour zone offsets)."""
    return F.from_utc_timestamp(F.date_trunc("hour", utc_wall_clock(ts)), F.current_timezone())


def utc_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of the UTC month an instant falls in."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")
