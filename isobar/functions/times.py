"""Forecast clocks, mixed-format time labels and map labels as column expressions.

All timestamps are UTC instants; jobs pin the session time zone to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROVIDER_TIME_ZONE = "America/New_York"

# Accepted time labels: date with '-' or '/', 'T' or a space, HH:MM[:SS], then
# nothing (UTC), 'Z', or an offset +HH:MM / -HH:MM of at most 18 hours.
TIME_LABEL_PATTERN = (
    r"\A[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-5][0-9])?(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9])?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_or_midnight(clock: Column | str) -> Column:
    return F.coalesce(_col(clock), F.lit(0))


def forecast_instant(date: Column | str, clock: Column | str | None = None) -> Column:
    """YYYYMMDD + HHMM integers to a UTC timestamp; null when the pair is no real time.

    A null clock is midnight, so 30 is 00:30. Null when the date is null or outside
    10000101..99991231, the clock is outside 0..2359, its minutes are 60 or more,
    or the calendar date does not exist.
    """
    date = _col(date).cast("long")
    hhmm = F.lit(0).cast("long") if clock is None else clock_or_midnight(clock).cast("long")
    ok = (
        date.isNotNull()
        & date.between(10000101, 99991231)
        & hhmm.between(0, 2399)
        & (F.pmod(hhmm, F.lit(100)) < 60)
    )
    stamp = F.try_make_timestamp(
        years=(date / 10000).cast("int"),
        months=F.pmod((date / 100).cast("long"), F.lit(100)).cast("int"),
        days=F.pmod(date, F.lit(100)).cast("int"),
        hours=(hhmm / 100).cast("int"),
        mins=F.pmod(hhmm, F.lit(100)).cast("int"),
        secs=F.lit(0),
        timezone=F.lit("UTC"),
    )
    return F.when(ok, stamp)


def parse_time_label(label: Column | str) -> Column:
    """Mixed-format labels to UTC instants; a missing offset means UTC, junk gives null.

    One match checks the whole label, so its parts are then read by position. That is
    cheap enough to run on every row.
    """
    s = _col(label)

    def digits(start: Column | int) -> Column:
        return s.substr(F.lit(start) if isinstance(start, int) else start, F.lit(2)).try_cast("int")

    has_seconds = s.substr(17, 1) == ":"
    zone_at = F.when(has_seconds, F.lit(20)).otherwise(F.lit(17))
    sign = s.substr(zone_at, F.lit(1))
    offset_minutes = F.when(
        sign.isin("+", "-"),
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1)) * (digits(zone_at + 1) * 60 + digits(zone_at + 4)),
    ).otherwise(F.lit(0))
    local = F.try_make_timestamp(
        years=s.substr(1, 4).try_cast("int"), months=digits(6), days=digits(9), hours=digits(12), mins=digits(15),
        secs=F.when(has_seconds, digits(18)).otherwise(F.lit(0)), timezone=F.lit("UTC"),
    )
    return F.when(s.rlike(TIME_LABEL_PATTERN), F.timestamp_seconds(F.unix_seconds(local) - offset_minutes * 60))


def clock_text(ts: Column | str) -> Column:
    """'HH', 'HH:MM' or 'HH:MM:SS': only as much precision as the instant needs."""
    ts = _col(ts)
    return (
        F.when((F.minute(ts) == 0) & (F.second(ts) == 0), F.date_format(ts, "HH"))
        .when(F.second(ts) == 0, F.date_format(ts, "HH:mm"))
        .otherwise(F.date_format(ts, "HH:mm:ss"))
    )


def time_label(ts: Column | str) -> Column:
    """Map label such as 'Fri 27 Nov 2026 · 00:30Z'."""
    ts = _col(ts)
    return F.concat(F.date_format(ts, "EEE dd MMM yyyy"), F.lit(" · "), clock_text(ts), F.lit("Z"))


def short_time_label(ts: Column | str) -> Column:
    """Short label such as '27 Nov · 00:30Z'."""
    ts = _col(ts)
    return F.concat(F.date_format(ts, "dd MMM"), F.lit(" · "), clock_text(ts), F.lit("Z"))


def parse_run_date(text: Column | str) -> Column:
    """Exactly eight digits forming a real date, else null (no trimming)."""
    s = _col(text)
    return F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))


def provider_date(ts: Column | str) -> Column:
    """Calendar date of a UTC instant in the provider's time zone."""
    return F.to_date(F.from_utc_timestamp(_col(ts), PROVIDER_TIME_ZONE))
