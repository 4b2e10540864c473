"""The visitor-bitmap hash: a polynomial hash of an id's decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_offset(id_col: Column, bits: int = 28, multiplier: int = 78) -> Column:
    """Bit position of an id in a ``2**bits`` visitor bitmap.

    h starts at 0 and, for each character c of the id's decimal text,
    becomes ``(h * multiplier + code(c)) mod 2**bits``.  Reducing at every
    step gives the same value as reducing once for a power-of-two size and
    never overflows.  Runs as a JVM-side ``aggregate`` over the characters.
    """
    size = 1 << bits
    chars = F.split(id_col.cast("string"), "")
    return F.aggregate(
        F.filter(chars, lambda ch: ch != ""),
        F.lit(0).cast("bigint"),
        lambda h, ch: F.pmod(h * F.lit(multiplier) + F.ascii(ch).cast("bigint"), F.lit(size)),
    )
