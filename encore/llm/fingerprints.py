"""Fingerprints of texts: all word-run hashes below a fixed share of the hash range.

Because the limit is the same for every text, the fingerprint of a union is
the union of fingerprints, and short texts can be compared with very long
ones: the share of the smaller fingerprint found in the larger estimates how
much of the shorter text the longer one contains. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
#: One in so many hashes is kept.
SCALE = 8


def _with(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column, words: int = WORDS, scale: int = SCALE) -> Column:
    """The sorted hashes, below 1/``scale`` of the range, of the text's runs of ``words`` words.

    A text with fewer words has one run of all its words. The smallest hash is
    kept whatever it is, so that only texts without words, nulls among them,
    have an empty fingerprint.
    """
    limit = (1 << 64) // scale - (1 << 63)
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(parts, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(h) - words + 1, F.lit(1)))
        return F.when(F.size(h) > 0, F.transform(places, lambda i: F.xxhash64(F.slice(h, i, words))))

    def low(r: Column) -> Column:
        return F.array_sort(F.array_distinct(F.concat(F.filter(r, lambda x: x < limit), F.array(F.array_min(r)))))

    return F.coalesce(_with(_with(hashed, runs), low), F.array().cast("array<long>"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def containment(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of the smaller text's word runs that the other text has; two empty texts are alike."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))
