"""Strict text-to-value parsing that never raises under ANSI mode.

Each helper returns null for text that does not match the expected form, so a
caller can turn a null into a reject reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def try_cast(c: Column, type_name: str) -> Column:
    """``c`` cast to ``type_name``, null where the cast fails (never raises under ANSI mode)."""
    return c.try_cast(type_name)


INTEGER_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Largest epoch value that still falls in year 9999 (9999-12-31T23:59:59 UTC).
MAX_EPOCH_SECONDS = 253402300799
MAX_EPOCH_MILLIS = 253402300799999


def is_integer_text(c: Column) -> Column:
    """True when ``c`` is a base-10 integer (optional sign) that fits BIGINT."""
    return F.coalesce(c.rlike(INTEGER_RE) & try_cast(c, "bigint").isNotNull(), F.lit(False))


def parse_long(c: Column) -> Column:
    """BIGINT of a base-10 integer text, else null."""
    return F.when(c.rlike(INTEGER_RE), try_cast(c, "bigint"))


def is_decimal_text(c: Column) -> Column:
    """True when ``c`` is a finite decimal number (sign and exponent allowed)."""
    d = try_cast(c, "double")
    return F.coalesce(
        c.rlike(DECIMAL_RE) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))),
        F.lit(False),
    )


def parse_epoch(c: Column, unit: str = "seconds") -> Column:
    """TIMESTAMP of an epoch integer text in ``seconds`` or ``millis``; null when out of range."""
    v = parse_long(c)
    hi = MAX_EPOCH_SECONDS if unit == "seconds" else MAX_EPOCH_MILLIS
    ok = v.between(0, hi)
    ts = F.timestamp_seconds(v) if unit == "seconds" else F.timestamp_millis(v)
    return F.when(ok, ts)


_WALL_PATTERNS = {
    # pattern -> (regex, positions of y, M, d, H, m, s as 1-based substring starts)
    "dd/MM/yyyy:HH:mm:ss": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z",
                            (7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2)),
    "yyyy-MM-dd HH:mm:ss": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
                            (1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)),
}


def wall_parts(c: Column, pattern: str) -> dict[str, Column] | None:
    spec = _WALL_PATTERNS[pattern]
    rx, *parts = spec
    names = ["y", "M", "d", "H", "m", "s"]
    out = {n: F.substring(c, p, ln).cast("int") for n, (p, ln) in zip(names, parts)}
    out["_ok"] = F.coalesce(c.rlike(rx), F.lit(False))
    return out


def parse_wall_time(c: Column, pattern: str, tz: str = "UTC") -> Column:
    """Instant of a zone-less wall time text in ``pattern`` read in zone ``tz``.

    Only real calendar times are accepted (no 30 February, hour 24 or second
    60).  The result does not depend on the session time zone.
    """
    p = wall_parts(c, pattern)
    ts = F.try_make_timestamp(p["y"], p["M"], p["d"], p["H"], p["m"], p["s"], F.lit(tz))
    return F.when(p["_ok"] & (p["s"] <= 59) & (p["H"] <= 23) & (p["m"] <= 59), ts)

