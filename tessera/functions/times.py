"""Time arithmetic on stored wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def wall_micros(time: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``time`` as its clock shows it, whatever the session's time zone."""
    t = F.col(time) if isinstance(time, str) else time
    days = F.unix_date(t.cast("date")) * F.lit(DAY_MICROS)
    seconds = F.hour(t) * F.lit(3600) + F.minute(t) * F.lit(60)
    return days + seconds.cast("long") * F.lit(1_000_000) + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def from_wall_micros(micros: Column) -> Column:
    """The inverse of :func:`wall_micros`, without a time zone."""
    parts = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + parts
