"""Wall-clock time features.

All timestamps are ``TIMESTAMP_NTZ`` local wall-clock times; offsets are
stored as text and never applied, so every feature here is independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict wall-clock layout yyyy-MM-dd HH:mm:ss.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def minute_of_day(ts="ts") -> Column:
    """hour * 60 + minute, 0 to 1439; seconds are dropped."""
    ts = _c(ts)
    return (F.hour(ts) * 60 + F.minute(ts)).cast("int")


def weekday_monday0(ts="ts") -> Column:
    """Monday = 0 to Sunday = 6."""
    return F.weekday(_c(ts)).cast("int")


def weekday_sunday1(ts="ts") -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_c(ts)).cast("int")


def hour_of_day(ts="ts") -> Column:
    """Fractional hour hour + minute / 60, in [0, 24); seconds are dropped."""
    ts = _c(ts)
    return F.hour(ts).cast("double") + F.minute(ts).cast("double") / 60.0


def day_fraction(ts="ts") -> Column:
    """Time of day as a fraction of the day, in [0, 1): the model input when serving."""
    return hour_of_day(ts) / 24.0


def parse_wall_clock(text) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` into TIMESTAMP_NTZ; null if the layout or the calendar is wrong."""
    text = _c(text)
    return F.when(text.rlike(WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def iso_wall_clock(text) -> Column:
    """Wall-clock part of an ISO timestamp text: first 19 characters with T turned into a space."""
    return F.translate(F.substring(_c(text), 1, 19), "T", " ")


def iso_offset(text) -> Column:
    """Offset part of an ISO timestamp text: everything after character 19 (may be empty)."""
    return F.substring(_c(text), 20, 1 << 30)


def split_iso_timestamp(text) -> tuple[Column, Column]:
    """Split ISO text into (wall-clock TIMESTAMP_NTZ, offset text) with no zone conversion."""
    return parse_wall_clock(iso_wall_clock(text)), iso_offset(text)


def wall_clock_seconds(ts="ts") -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time, with no zone involved.

    Differences of these values are true wall-clock durations whatever the
    session time zone (Spark's own timestamp differences and truncation pass
    through the session zone and shift times that fall in a daylight-saving gap).
    """
    ts = _c(ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * 86400
            + F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60 + F.second(ts).cast("long"))


def hour_start(ts="ts") -> Column:
    """The wall-clock hour a time falls in, as TIMESTAMP_NTZ, with no zone involved."""
    ts = _c(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def format_wall_clock(ts="ts") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock time, with no zone involved."""
    ts = _c(ts)
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts), F.dayofmonth(ts),
                           F.hour(ts), F.minute(ts), F.second(ts))
