"""Removing passages that a document shares with an earlier one.

A text is a sequence of lines, cut further where sentences end, and each has
a hash. Documents that may overlap are found by rare hashes: those of runs of
neighbouring lines with enough words, which hardly occur twice unless they
were copied. Every such run leads to the earliest document that has it. The
two are aligned by patience diff: lines that stand once in both, in an order
that both share, anchor the common blocks. Where that leaves something over,
because lines stand twice or blocks moved, the runs themselves are compared.
Aligned blocks are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from encore.llm.spans import Texts, byte_set, chunks, hash_runs, list_array, mix
from encore.llm.text_maps import bound_batches, map_texts, read_documents, row_key
from encore.session import checkpoint_root

#: Words that a shared passage needs to be deleted; shorter ones recur by chance or are set phrases.
MIN_BLOCK_WORDS = 20
#: Two texts that share this part of their words in common blocks are versions of one document.
REVISED = 0.8
#: A text with more than one in so many of all overlaps is copied for them.
SPREAD = 1_000
#: What ends a sentence, at the end of a word; a quote or bracket may follow.
STOPS = [x.encode() for x in ".!?…।؟。！？"]
#: The UTF-8 bytes of full stops, exclamation and question marks of scripts without spaces.
WIDE_STOPS = [tuple(x.encode()) for x in "。！？"]
CLOSING = byte_set(b"\"')]")


def _ends_sentence(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the words data[start:end] end a sentence."""
    end = end - (CLOSING[data[end - 1]] & (end - start > 1))
    found = np.zeros(len(start), bool)
    for stop in STOPS:
        fits = end - start >= len(stop)
        for k, byte in enumerate(reversed(stop), 1):
            fits &= data[np.maximum(end - k, 0)] == byte
        found |= fits
    return found


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, words) of the text between white space, cut after the stops of scripts without spaces.

    Each character of such a script counts as a word.
    """
    start, end, _ = texts.tokens()
    data = np.append(texts.data, np.zeros(3, np.uint8))
    wide = ((data >= 0xE3) & (data <= 0xE9)) | (data == 0xE0) & (np.roll(data, -1) >= 0xB8)
    count = np.concatenate([[0], np.cumsum(wide)])
    if count[-1]:
        inner = np.concatenate([np.flatnonzero((data[:-2] == x) & (data[1:-1] == y) & (data[2:] == z)) + 3 for x, y, z in WIDE_STOPS])
        inner = np.setdiff1d(inner[np.searchsorted(start, inner) > np.searchsorted(end, inner, "right")], end)
        start, end = np.sort(np.append(start, inner)), np.sort(np.append(end, inner))
    return start, end, np.maximum(count[end] - count[start], 1)


def _units(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, words, units per row) of the sentences, without the white space around them; a line end ends one too."""
    start, end, words = _pieces(texts)
    if not len(start):
        return start, end, words, np.zeros(texts.rows, int)
    breaks = np.cumsum(texts.data == 10)
    first = np.ones(len(start), bool)
    first[1:] = (breaks[start[1:]] > breaks[start[:-1]]) | _ends_sentence(texts.data, start[:-1], end[:-1])
    rows = np.searchsorted(texts.offsets, start, "right")
    first[1:] |= rows[1:] > rows[:-1]
    at = np.flatnonzero(first)
    after = np.append(at[1:], len(start))
    total = np.concatenate([[0], np.cumsum(words)])
    return start[at], end[after - 1], total[after] - total[at], np.diff(np.searchsorted(start[at], texts.offsets))


def shortest_runs(words: np.ndarray, counts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, end) of the runs of sentences with ``min_words`` words that can't lose their last sentence, or can't lose their first.

    ``counts`` are the sentences per row; no run crosses rows. Each sentence of a
    passage with enough words lies in such a run inside the passage.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    row_end = np.repeat(np.cumsum(counts), counts)
    row_first = row_end - np.repeat(counts, counts)
    unit = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + min_words)
    first = np.searchsorted(total, total[1:] - min_words, "right") - 1
    right, left = end <= row_end, first >= row_first
    # Both numbers in one, so that a plain sort finds the runs that are listed twice.
    base = len(words) + 1
    return np.divmod(np.unique(np.concatenate([unit[right] * base + end[right], first[left] * base + unit[left] + 1])), base)


def _earliest(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For every key, the smallest place that has an equal one."""
    order = np.lexsort((places, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    found = np.empty(len(keys), np.int64)
    found[order] = places[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return found


def _place() -> Column:
    """Identifies a row by its doc_id and text, and sorts by them; null ids come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.conv(F.substring(row_key(), 1, 15), 16, 10).cast("long").alias("content"))


def _sequences(docs: DataFrame) -> DataFrame:
    """(place, lines, words): the hashes of every text's lines, and their words."""

    def compute(texts: Texts) -> list[pa.Array]:
        start, end, words, counts = _units(texts)
        return [list_array(texts.hash_spans(start, end).view(np.int64), counts, pa.int64()), list_array(words, counts, pa.int32())]

    return map_texts(docs, F.col("text"), {"place": _place()}, "lines array<long>, words array<int>", compute)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(values, values per row) of a list column."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _keys(sequences: DataFrame, min_words: int) -> DataFrame:
    """(place, keys, near): the hashes of every text's runs of lines with ``min_words`` words.

    Runs that an earlier text has which is read along with this one need no
    key. ``near`` lists those texts instead, so that the rows of a very common
    run don't meet in one task.
    """
    place = sequences.schema["place"].dataType
    schema = StructType([StructField("place", place), StructField("keys", ArrayType(LongType())), StructField("near", ArrayType(place))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            (lines, counts), (words, _) = map(_flat, batch.columns[1:])
            first, end = shortest_runs(words, counts, min_words)
            keys = hash_runs(lines.view(np.uint64), first, end)
            row = np.searchsorted(np.cumsum(counts), first, "right")
            places = batch.column(0).to_pylist()
            in_order = sorted(range(len(places)), key=lambda k: tuple(places[k].values()))
            rank = np.empty(len(places), int)
            rank[in_order] = np.arange(len(places))
            # Equal rows have equal places; none of them is earlier.
            same = [k and places[x] == places[in_order[k - 1]] for k, x in enumerate(in_order)]
            rank = np.maximum.accumulate(np.where(same, 0, np.arange(len(places))))[rank]
            holder = _earliest(keys, rank[row])
            held = holder < rank[row]
            near = [[] for _ in places]
            for k, h in np.unique(np.stack([row[held], holder[held]], 1), axis=0):
                near[k].append(places[in_order[h]])
            lists = list_array(keys[~held].view(np.int64), np.bincount(row[~held], minlength=len(places)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(near, pa.list_(batch.column(0).type))], schema.names)

    return sequences.mapInArrow(run, schema)


def _overlaps(sequences: DataFrame, min_words: int) -> DataFrame:
    """(place, holder) of every text and each earlier one that is the first to have one of its runs."""
    keys = _keys(sequences, min_words)
    none = F.lit(None).cast(sequences.schema["place"].dataType)
    entries = F.concat(
        F.transform("keys", lambda k: F.struct(k.alias("key"), none.alias("near"))),
        F.transform("near", lambda p: F.struct(F.xxhash64("place", p).alias("key"), p.alias("near"))))
    rows = keys.select("place", F.inline(entries))
    # One shuffle of narrow rows; a join with the earliest holders would write them twice.
    earliest = F.min("place").over(Window.partitionBy("key"))
    holder = F.coalesce("near", F.when(earliest < F.col("place"), earliest))
    return rows.select("place", holder.alias("holder")).where("holder is not null").distinct()


def _anchors(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Places (in own, in other) of the lines that stand once in both, as many as keep one order."""
    (a, at_a, n_a), (b, at_b, n_b) = (np.unique(x, return_index=True, return_counts=True) for x in (own, other))
    _, i, j = np.intersect1d(a[n_a == 1], b[n_b == 1], assume_unique=True, return_indices=True)
    pairs = sorted(zip(at_a[n_a == 1][i].tolist(), at_b[n_b == 1][j].tolist()))
    # Patience: each pair goes on the first pile whose top isn't smaller, and points to the top of the pile before.
    tops, heads, before = [], [], []
    for k, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(heads[pile - 1] if pile else -1)
        tops[pile : pile + 1], heads[pile : pile + 1] = [place], [k]
    chain, k = [], heads[-1] if heads else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def common_blocks(own: np.ndarray, other: np.ndarray, own_words: np.ndarray, other_words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """(first, end) of the blocks of lines with ``min_words`` words in ``own`` that ``other`` has too; they may overlap."""
    total = np.concatenate([[0], np.cumsum(own_words)])
    a, b, at, blocks = own.tolist(), other.tolist(), 0, []
    for i, j in _anchors(own, other):
        if i < at:
            continue
        first, back, end, ahead = i, j, i + 1, j + 1
        while first > at and back and a[first - 1] == b[back - 1]:
            first, back = first - 1, back - 1
        while end < len(a) and ahead < len(b) and a[end] == b[ahead]:
            end, ahead = end + 1, ahead + 1
        if total[end] - total[first] >= min_words:
            blocks.append((first, end))
        at = end
    covered = np.zeros(len(a) + 1, int)
    for first, end in blocks:
        covered[first + 1 : end + 1] = 1
    covered = np.cumsum(covered)
    # What is left may stand twice in one of the texts, or elsewhere than the lines around it.
    first, end = shortest_runs(own_words, np.array([len(a)]), min_words)
    left = covered[end] - covered[first] < end - first
    if left.any():
        known = hash_runs(other.view(np.uint64), *shortest_runs(other_words, np.array([len(b)]), min_words))
        left[left] = np.isin(hash_runs(own.view(np.uint64), first[left], end[left]), known)
        blocks += zip(first[left].tolist(), end[left].tolist())
    return blocks


def aligned_spans(own: np.ndarray, other: np.ndarray, own_words: np.ndarray, other_words: np.ndarray, min_words: int, revised: float) -> list[int]:
    """The first and end of the common blocks in turn; the whole text if they make up the share ``revised`` of both texts."""
    blocks = common_blocks(own, other, own_words, other_words, min_words)
    common = np.zeros(len(own), bool)
    for first, end in blocks:
        common[first:end] = True
    if blocks and own_words[common].sum() >= revised * max(own_words.sum(), other_words.sum()):
        return [0, len(own)]
    return [x for block in blocks for x in block]


def repeated_blocks(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS, revised: float = 1.0) -> DataFrame:
    """(place, spans): for each text that repeats passages of earlier ones, the first and end of these blocks of lines, in turn; they may overlap.

    Earlier means a smaller doc_id; null ids come last. See ``aligned_spans`` for ``revised``.
    """
    checkpoint_root(docs.sparkSession)
    sequences = _sequences(docs).checkpoint()
    overlaps = _overlaps(sequences, min_words).checkpoint()
    total = overlaps.count()
    # A text that very many others repeat is copied, so that they spread over tasks; there are fewer such texts than SPREAD.
    busy = F.broadcast(overlaps.groupBy(F.col("holder").alias("busy")).agg(F.count("*").alias("n")).where(F.col("n") * SPREAD > max(total, SPREAD)).select(
        "busy", F.ceil(F.col("n") * SPREAD / max(total, SPREAD)).cast("int").alias("copies")))
    copies = F.coalesce("copies", F.lit(1))
    pairs = overlaps.join(busy, F.col("holder") == F.col("busy"), "left").select("place", "holder", F.pmod(F.xxhash64("place"), copies).cast("int").alias("copy"))
    others = sequences.join(busy, F.col("place") == F.col("busy"), "left").select(
        F.col("place").alias("of"), F.col("lines").alias("other"), F.col("words").alias("other_words"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("of_copy"))

    @F.pandas_udf(ArrayType(IntegerType()))
    def align(own: pd.Series, other: pd.Series, own_words: pd.Series, other_words: pd.Series) -> pd.Series:
        return pd.Series([aligned_spans(*pair, min_words, revised) for pair in zip(own, other, own_words, other_words)])

    both = pairs.join(sequences, "place").join(others, (F.col("holder") == F.col("of")) & (F.col("copy") == F.col("of_copy")))
    blocks = both.select("place", align("lines", "other", "words", "other_words").alias("spans"))
    return blocks.groupBy("place").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_spans(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without byte spans, and how many of its lines lost text. Lines that lost all their words go whole."""
    data = text.encode()
    gone = np.zeros(len(data) + 1, bool)
    for begin, end in spans:
        gone[begin:end] = True
    kept, touched, at = [], 0, 0
    for line in data.split(b"\n"):
        cut = gone[at : at + len(line)]
        if cut.any():
            touched += bool(line.strip())
            edges = np.flatnonzero(np.diff(cut, prepend=True, append=True)).reshape(-1, 2)
            line = b" ".join(x for a, b in edges if (x := line[a:b].strip()))
        if line or not (cut.any() or gone[at]):
            kept.append(line)
        at += len(cut) + 1
    rest = b"\n".join(kept)
    return (rest.decode() if rest.strip() else ""), touched


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("removed_lines", IntegerType())]))
def _cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    found = []
    for t, blocks in zip(text, spans):
        if blocks is None:
            found.append((t, 0))
            continue
        (_, _, texts), = chunks(pa.array([t]))
        start, end, _, _ = _units(texts)
        found.append(without_spans(t, list(zip(start[blocks[::2]].tolist(), end[blocks[1::2] - 1].tolist()))))
    return pd.DataFrame({"text": pd.Series([t for t, _ in found], dtype=object), "removed_lines": pd.Series([n for _, n in found], dtype="int32")})


def _cleaned(docs: DataFrame, min_words: int, revised: float) -> DataFrame:
    """Every row of ``docs`` as ``row``, and its new text and number of lines that lost text as ``cut``."""
    found = repeated_blocks(docs, min_words, revised).withColumnRenamed("place", "found_place")
    rows = docs.select(F.struct("*").alias("row"), _place().alias("own_place"))
    joined = rows.join(found.hint("shuffle_hash"), F.col("own_place") == F.col("found_place"), "left")
    return joined.select("row", _cut("row.text", "spans").alias("cut"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages that an earlier document has, plus ``removed_lines``.

    A passage is a run of whole sentences with ``min_words`` words or more,
    however it is cut into lines. The earliest document keeps it. Later exact
    copies become empty texts, and stay as rows; rows equal in id and text count
    as one and are all treated alike. Null and empty texts stay as they are;
    other columns pass through, except that ``removed_lines``, the number of
    lines that lost text, replaces a column of that name.
    """
    others = [F.col("cut.text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"]
    return _cleaned(docs, min_words, 1.0).select(*others, F.col("cut.removed_lines"))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS, revised: float = REVISED) -> DataFrame:
    """``docs`` with their columns, without passages of earlier documents; ``n_chars`` counts the new text.

    A document that shares the share ``revised`` of its words, and of the
    other's, with one earlier document is a revision of it and loses all of
    its text. What little differs would make no document of its own.
    """
    new = {"text": F.col("cut.text"), "n_chars": F.char_length("cut.text").cast("long").alias("n_chars")}
    return _cleaned(docs, min_words, revised).select(*[new.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's id, its text without passages of earlier documents, and the number of lines removed."""
    return remove_repeated_passages(read_documents(spark, source_dir).select("doc_id", "text"))
