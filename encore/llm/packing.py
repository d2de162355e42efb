"""Packing token ids into windows of fixed length with little padding.

Documents longer than a window are first cut into full windows. What is left
of them, and all shorter documents, are placed by best fit, longest first:
each goes to the open window that it fills best.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text_maps import bound_batches, read_documents
from encore.llm.token_ids import WordTokenizer
from encore.session import checkpoint_root

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Pieces packed by one task; windows are not shared between tasks.
PIECES_PER_TASK = 20_000
TEXTS_AT_ONCE = 500


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """The pieces of every row of ``docs`` (doc_id, text): full windows, then the rest.

    Returns doc_id, start, length, ids_crc32 and doc_tokens. Each document
    ends with one id that marks its end, so a null or empty text has one
    piece of that id alone.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows = []
                for row, ids in enumerate(tokenizer.encode([t or "" for t in part.column(1).to_pylist()])):
                    ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        rows.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:])], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


class OpenWindows:
    """Open windows by remaining room, in a segment tree over the possible amounts of room."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room that is at least ``needed``."""
        node = needed + self.size
        while not self.count[node]:
            while node & 1:  # a right child: nothing more to the right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(window number, offset) of every piece, placed longest first; no piece is longer than ``window``."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, made = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.take(length)
        if found is None:
            found, made = (made, window), made + 1
        number[i], offset[i] = found[0], window - found[1]
        if found[1] > length:
            opened.add(found[0], found[1] - length)
    return number, offset


def pack_pieces(pieces: DataFrame, window: int = WINDOW, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each; pieces of full length get a sequence of their own."""
    checkpoint_root(pieces.sparkSession)
    # Fixed before numbering, so that a lost task finds the same numbers again.
    numbered = pieces.checkpoint().withColumn("number", F.monotonically_increasing_id())
    short = numbered.where(F.col("length") < window)
    tasks = max(1, -(-short.count() // pieces_per_task))

    columns = [*pieces.columns, "sequence_id", "offset"]

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number", ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), window)
        # Even numbers here, odd ones for full pieces.
        rows["sequence_id"], rows["offset"] = 2 * (sequence * tasks + rows["task"]), offset
        return rows[columns]

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    placed = short.withColumn("task", F.pmod(F.xxhash64("number"), F.lit(tasks))).groupBy("task").applyInPandas(place, fields)
    full = numbered.where(F.col("length") == window).withColumn("sequence_id", 2 * F.col("number") + 1)
    return placed.unionByName(full.drop("number").withColumn("offset", F.lit(0).cast("long")))


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all ``docs`` and their places in sequences of at most 2048 ids."""
    return pack_pieces(token_pieces(docs, tokenizer_definition(tokenizer_dir)))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(read_documents(spark, source_dir))
