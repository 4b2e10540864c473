"""Column-expression helpers: text splitting, strict parsing, time arithmetic, hashing."""

from eventkiln.functions.text import field, split_fields, trim_ctl
from eventkiln.functions.parse import (
    is_decimal_text,
    is_integer_text,
    parse_epoch,
    parse_long,
    parse_wall_time,
)
from eventkiln.functions.time import (
    MICROS,
    from_micros,
    micros,
    utc_date,
)
from eventkiln.functions.hashing import bitmap_offset

__all__ = [
    "MICROS",
    "bitmap_offset",
    "field",
    "from_micros",
    "is_decimal_text",
    "is_integer_text",
    "micros",
    "parse_epoch",
    "parse_long",
    "parse_wall_time",
    "split_fields",
    "trim_ctl",
    "utc_date",
]
