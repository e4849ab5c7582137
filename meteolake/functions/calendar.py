"""Local time and calendar fields.

Timestamps stay TIMESTAMP_NTZ end to end: ``convert_timezone`` shifts a UTC
wall-clock time into each row's own zone without passing through the session
time zone, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_local_time(ts_utc="ts_utc", zone="timezone") -> Column:
    """UTC wall-clock time to the wall-clock time of ``zone``, daylight saving applied."""
    ts = F.col(ts_utc) if isinstance(ts_utc, str) else ts_utc
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, ts)


def calendar_fields(df: DataFrame, ts: str = "ts_local") -> DataFrame:
    """Adds ``year, month, day, hour`` of ``ts`` (months from 1)."""
    return df.withColumns({
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    })


_EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_seconds(ts_ntz) -> Column:
    """Whole seconds since 1970 of a UTC TIMESTAMP_NTZ, independent of the session zone.

    Built from the date and time fields: differences between timestamps pass
    through the session zone, which skips and repeats hours.
    """
    t = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    days = F.unix_date(t.cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def epoch_micros(ts_ntz) -> Column:
    t = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    fraction = (F.extract(F.lit("SECOND"), t) % 1 * 1_000_000).cast("long")
    return epoch_seconds(t) * 1_000_000 + fraction


def utc_wall_clock(ts) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ),
    exactly and whatever the session zone is."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(t), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def utc_hour(ts_ntz: Column) -> Column:
    """The whole UTC hour of a UTC TIMESTAMP_NTZ, independent of the session zone."""
    hours = F.floor(epoch_seconds(ts_ntz) / 3600).cast("int")
    return F.timestamp_add("HOUR", hours, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
