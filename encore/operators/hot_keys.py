"""Joining rows with one value per key, however many rows a key has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No more keys than this can each hold over a MOST_HOT-th of all rows, which bounds the broadcast.
MOST_HOT = 5_000


def join_values(rows: DataFrame, values: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` and ``values`` on ``key``, without gathering a hot key's rows in one task.

    ``values`` has one row per key. Its column ``size``, left out of the
    result, tells how many of the ``total`` rows have the key. Keys with over a
    ``MOST_HOT``-th of the rows come to the rows by broadcast, all others meet
    theirs by a shuffle. Null keys match nothing.
    """
    hot = F.col(size) > total / MOST_HOT
    few = F.broadcast(values.where(hot).drop(size))
    rest = rows.join(few.select(key), key, "left_anti").join(values.where(~hot).drop(size), key)
    return rows.join(few, key).unionByName(rest)
