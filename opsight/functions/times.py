"""Local times (TIMESTAMP_NTZ) as microseconds, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def local_micros(ts: Column, since: Column | None = None) -> Column:
    """Microseconds between local times, by default since the start of 1970.

    The interval is taken between the local times themselves: casting them to
    instants would shift those in a clock change.
    """
    gap = ts - (_epoch() if since is None else since)
    day, hour, minute, second = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (((day.cast("bigint") * 24 + hour) * 60 + minute) * 60_000_000 + second * 1_000_000).cast("bigint")


def local_time(micros: Column) -> Column:
    """The local time that :func:`local_micros` has turned into ``micros``."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(secs=seconds)
