"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def duration_us(text: str | int) -> int:
    """Microseconds of a duration such as ``'10 s'``, ``'5 min'``, ``'1 h'``, ``'250 ms'`` or an int."""
    if isinstance(text, int):
        return text
    num, unit = text.split()
    unit = {"seconds": "s", "second": "s", "sec": "s", "minutes": "min", "minute": "min",
            "hours": "h", "hour": "h", "days": "d", "day": "d", "millis": "ms"}.get(unit, unit)
    return int(float(num) * MICROS[unit])


def micros(c: Column | str) -> Column:
    """Epoch microseconds of a TIMESTAMP column."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def from_micros(c: Column) -> Column:
    """TIMESTAMP of epoch microseconds."""
    return F.timestamp_micros(c)


def floor_to(c: Column, step_us: int, offset_us: int = 0) -> Column:
    """Greatest ``offset + k * step`` at or below ``c`` (epoch microseconds)."""
    return c - F.pmod(c - F.lit(offset_us), F.lit(step_us))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS["d"])).cast("int"))


def offset_date(ts: Column | str, offset_us: int) -> Column:
    """Calendar date of a TIMESTAMP in a fixed-offset zone (offset in microseconds)."""
    return F.date_from_unix_date(F.floor((micros(ts) + F.lit(offset_us)) / F.lit(MICROS["d"])).cast("int"))


def zone_offset_us(tz: str) -> int:
    """Offset of a fixed zone such as ``'UTC'``, ``'UTC+08:00'`` or ``'+08:00'`` in microseconds."""
    t = tz.strip().upper().replace("UTC", "").replace("GMT", "")
    if not t:
        return 0
    sign = -1 if t[0] == "-" else 1
    hh, _, mm = t.lstrip("+-").partition(":")
    return sign * (int(hh) * MICROS["h"] + int(mm or 0) * MICROS["min"])


def zone_id(tz: str) -> str:
    """Zone id accepted by Spark for a fixed offset written as ``'UTC+08:00'``."""
    off = zone_offset_us(tz)
    if off == 0:
        return "UTC"
    sign = "+" if off > 0 else "-"
    m = abs(off) // MICROS["min"]
    return f"{sign}{m // 60:02d}:{m % 60:02d}"
