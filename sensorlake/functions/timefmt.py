"""Time helpers that do not depend on the session time zone.

Readings carry UTC instants. Labels (``HH:mm``), calendar days and hour
buckets are derived from epoch arithmetic so that a job gives the same answer
whatever ``spark.sql.session.timeZone`` the cluster uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of event times sent by sensors, always UTC.
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# The same, optionally followed by a dot and one to three fraction digits.
WIRE_TIME_MILLIS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?$"


def parse_wire_time(s: Column, allow_millis: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSS]`` text as a UTC instant.

    Returns null for text of any other shape and for impossible dates or
    times (``02-30``, ``24:00:00``). The trailing ``Z`` pins the zone, so the
    session time zone is irrelevant.
    """
    pattern = WIRE_TIME_MILLIS_PATTERN if allow_millis else WIRE_TIME_PATTERN
    fmt = "yyyy-MM-dd HH:mm:ss[.SSS]X" if allow_millis else "yyyy-MM-dd HH:mm:ssX"
    parsed = F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(fmt))
    return F.when(s.rlike(pattern), parsed)


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def hh_mm(ts: Column) -> Column:
    """24-hour ``HH:mm`` label of an instant in UTC; midnight is ``00:00``."""
    secs_of_day = F.pmod(F.unix_seconds(ts), F.lit(86_400))
    return F.format_string(
        "%02d:%02d",
        (secs_of_day / 3600).cast("int"),
        ((secs_of_day % 3600) / 60).cast("int"),
    )


def wire_time(ts: Column) -> Column:
    """Format an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction truncated."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))
    sod = F.pmod(secs, F.lit(86_400))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    return F.when(ts.isNotNull(), F.concat(day.cast("string"), F.lit(" "), clock))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
