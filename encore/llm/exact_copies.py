"""Exact copies, found with a Bloom filter of text hashes that may repeat.

The first pass reads all texts and builds the filter: the slots that the
hashes of two or more texts fall on. The second pass looks every hash up in
it. A text whose slots aren't all in the filter is certainly unique and goes
straight through; only the others are shuffled to be counted exactly. The
filter's size is bounded. A corpus too large for it sends more unique texts
through the shuffle, with the same result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.bitmaps import has_bit
from encore.llm.text_maps import read_documents
from encore.session import checkpoint_root

#: Filter bits for each text: with two slots a text, about 1.5 % of unique texts pass for possible copies.
BITS_PER_TEXT = 16
#: Bits in one bitmap of the ``bitmap_*`` functions.
BITMAP_BITS = 32_768
#: The filter never takes more bytes than this, as every executor holds it whole.
MAX_FILTER_BYTES = 64 << 20
#: A group with more than one in so many rows is common. There are fewer such groups than this, so they can be sent to every task.
COMMON_SHARE = 10_000

#: The same result in DuckDB's SQL.
MARKED_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256 FROM documents
), groups AS (SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text_sha256)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM texts JOIN groups USING (text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A to Z in lower case; equal for texts that differ in nothing else. Null counts as empty."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(F.encode(lowered, "UTF-8"), 256)


def _slots(digest: Column, bitmaps: int) -> tuple[Column, Column, Column]:
    """The bitmap that a text's hash falls on, and its two bits there."""
    bits = F.xxhash64(digest, F.lit(1))
    return (
        F.pmod(F.xxhash64(digest), F.lit(bitmaps)).alias("bitmap"),
        bits.bitwiseAND(BITMAP_BITS - 1).alias("bit_a"),
        F.shiftrightunsigned(bits, 32).bitwiseAND(BITMAP_BITS - 1).alias("bit_b"),
    )


def repeated_slots(slots: DataFrame) -> DataFrame:
    """(filter_bitmap, filter_bits): all slots of ``slots`` (bitmap, bit_a, bit_b) that occur twice or more.

    Counts are summed up in each task before they are shuffled.
    """
    each = slots.select("bitmap", F.explode(F.array("bit_a", "bit_b")).alias("bit"))
    twice = each.groupBy("bitmap", "bit").agg(F.count("*").alias("n")).where("n > 1")
    return twice.groupBy(F.col("bitmap").alias("filter_bitmap")).agg(F.bitmap_construct_agg("bit").alias("filter_bits"))


def mark_copies(docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES, common_share: int = COMMON_SHARE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they differ in the case of A to Z at most; null and
    empty texts are equal. Of equal texts the row with the largest doc_id
    stays, and its id is the ``keep_id`` of all. Null ids count as smallest.
    Of rows that are equal in id and text, one stays.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"), F.monotonically_increasing_id().alias("row_id")).checkpoint()
    total = rows.count()
    bitmaps = max(1, min(total * BITS_PER_TEXT // BITMAP_BITS + 1, max_filter_bytes * 8 // BITMAP_BITS))
    slotted = rows.select("*", *_slots(F.col("text_sha256"), bitmaps))
    found = F.broadcast(repeated_slots(slotted))
    looked_up = slotted.join(found, F.col("bitmap") == F.col("filter_bitmap"), "left")
    maybe = has_bit(F.col("filter_bits"), F.col("bit_a")) & has_bit(F.col("filter_bits"), F.col("bit_b"))
    looked_up = looked_up.select("doc_id", "text_sha256", "row_id", maybe.alias("maybe"))
    unique = looked_up.where("not maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")

    possible = looked_up.where("maybe").drop("maybe")
    groups = possible.groupBy(F.col("text_sha256").alias("of")).agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row_id")).alias("keep"))
    # Rows of common texts stay where they are; the shuffle of the others has no hot key.
    is_common = F.col("group_size") * common_share > total
    common = F.broadcast(groups.where(is_common))
    same = F.col("text_sha256") == F.col("of")
    counted = possible.join(common, same).unionByName(possible.join(common, same, "left_anti").join(groups.where(~is_common), same))
    kept = F.struct("doc_id", "row_id").eqNullSafe(F.col("keep"))
    return unique.unionByName(counted.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one row of each group of equal texts, the one with the largest doc_id; columns stay as they are."""
    marks = mark_copies(docs).where("group_size > 1")
    pairs = marks.groupBy(F.col("doc_id").alias("of"), "text_sha256").agg(F.max("kept").alias("stays"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), text_digest(F.col("text")).alias("digest"))
    joined = rows.join(pairs, F.col("own_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("text_sha256")), "left")
    # Rows equal in id and text can only be told apart by dropping all but one.
    repeated = joined.where("stays").dropDuplicates(["own_id", "digest"])
    return joined.where("stays is null").unionByName(repeated).select("row.*")


def documents_with_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the row that stays of all with its text, and how many there are."""
    return mark_copies(read_documents(spark, source_dir))
