"""Column expressions for ratings, ordering, lookups and history entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.schemas import DETAIL_FIELDS, UNKNOWN

# A valid rating is ASCII text: an optional sign and at least one digit, and
# nothing else (no white space, no line break before the end).
VALID_RATING_PATTERN = r"\A[+-]?[0-9]+\z"


def rating_value(rating: Column | str = "rating") -> Column:
    """The 32-bit integer of a valid rating text, else null.

    ``+4`` and ``007`` are valid; `` 5``, ``5\\n``, ``4.5``, non-ASCII digits
    and values outside the 32-bit range are not. There is no range check.
    """
    c = F.col(rating) if isinstance(rating, str) else rating
    return F.when(c.rlike(VALID_RATING_PATTERN), c.try_cast("int"))


def valid_rating(rating: Column | str = "rating") -> Column:
    """True exactly when the rating text is a valid rating."""
    return F.coalesce(rating_value(rating).isNotNull(), F.lit(False))


def order_struct(prefix: str = "") -> Column:
    """Log order of a record, (ts, partition, seq), as one comparable struct."""
    return F.struct(
        F.col(prefix + "ts").alias("ts"),
        F.col(prefix + "partition").alias("partition"),
        F.col(prefix + "seq").alias("seq"),
    )


def utc_day(ts: Column | str = "ts") -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def fill_on_miss(matched: Column, value: Column) -> Column:
    """The looked-up value on a match (nulls kept), the UNKNOWN marker on a miss."""
    return F.when(matched, value).otherwise(F.lit(UNKNOWN))


def detail_entry(artist_id: Column | str = "artistID", fields: Sequence[str] = DETAIL_FIELDS) -> Column:
    """The six-field history entry of one enriched rating.

    ``artist_id`` fills the artistID slot; the as-shipped layout of the
    album changelog puts the album id there.
    """
    cols = []
    for f in fields:
        if f == "artistID":
            c = F.col(artist_id) if isinstance(artist_id, str) else artist_id
            cols.append(c.alias("artistID"))
        else:
            cols.append(F.col(f).alias(f))
    return F.struct(*cols)
