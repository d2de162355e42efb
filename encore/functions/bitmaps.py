"""Looking up bits in the bitmaps that Spark's ``bitmap_*`` functions build."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_bit(bits: Column, bit: Column) -> Column:
    """Whether a bitmap has the bit at a position from 0; the lowest bit of each byte comes first. A null bitmap has none."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
