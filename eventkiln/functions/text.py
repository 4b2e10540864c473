"""Splitting and trimming of delimited text lines.

Lines are cut the way Java's ``String.split`` cuts them, because the feeds were
written for such readers: every separator splits, trailing empty fields are
dropped, an empty line is one empty field and a line of separators only has
no fields.  Trimming removes every character up to U+0020 (spaces, tabs,
control characters), which Spark's ``trim`` would leave in place.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CTL = r"[\x00-\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends."""
    return F.regexp_replace(_col(c), rf"^{_CTL}+|{_CTL}+\z", "")


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``; drop trailing empty fields.

    ``''`` gives ``['']``; a line made only of separators gives ``[]``.
    Null stays null.
    """
    s = _col(c)
    esc = re.escape(sep)
    stripped = F.regexp_replace(s, rf"(?:{esc})+\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def field(arr: Column, i: int, trim: bool = True) -> Column:
    """Field ``i`` (0-based) of a split array, null when absent; trimmed by default."""
    v = F.get(arr, F.lit(i))
    return trim_ctl(v) if trim else v
