"""Similarity join of texts on their word n-grams.

Equal texts are put together first. MinHash banding then proposes pairs: two
texts meet wherever all hashes of a band agree. Each pair is verified on the
full n-gram sets, once, in the first band where it meets. Pairs never leave
the task that verifies them; it returns a few rows per text.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.spans import BASE, Texts, list_array, mix, word_runs
from encore.llm.text_maps import map_texts, read_documents, row_key
from encore.operators.components import connected_components
from encore.operators.hot_keys import join_values
from encore.session import checkpoint_root

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
ROWS = 5
#: Texts and n-grams that meet in one block; larger groups are compared block by block.
BLOCK_TEXTS = 256
BLOCK_GRAMS = 200_000
#: N-grams verified by one call, on average; it may take many small blocks.
TASK_GRAMS = 2_000_000
#: Cells of a membership matrix held at once.
MATRIX_CELLS = 1 << 22


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS) -> int:
    """Bands of ``rows`` hashes needed to propose a pair of the given similarity with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _signatures(words: int, bands: int, rows: int):
    """A function from texts to their number of n-grams and their band hashes."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def signatures(texts: Texts) -> list[pa.Array]:
        start, end, counts = texts.tokens()
        grams, per_row = word_runs(texts.hash_spans(start, end), counts, words)
        full = np.flatnonzero(per_row)
        first = (np.cumsum(per_row) - per_row)[full]
        out = np.zeros((len(full), bands), np.uint64)
        for k, factor in enumerate(factors if len(full) else ()):
            least = np.minimum.reduceat(grams * factor, first)
            out[:, k // rows] = mix(out[:, k // rows] * np.uint64(BASE) + least)
        return [pa.array(per_row), list_array(out.ravel().view(np.int64), np.where(per_row > 0, bands, 0), pa.int64())]

    return signatures


def _gram_sets(words: int):
    def gram_sets(texts: Texts) -> list[pa.Array]:
        start, end, counts = texts.tokens()
        grams, per_row = word_runs(texts.hash_spans(start, end), counts, words)
        sets = [np.unique(g) for g in np.split(grams, np.cumsum(per_row)[:-1])]
        return [list_array(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]), pa.int64())]

    return gram_sets


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two of the sets share, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets)
    order = np.argsort(items)
    items, owner = items[order], owner[order]
    new = np.ones(len(items), bool)
    new[1:] = items[1:] != items[:-1]
    item = np.cumsum(new) - 1
    common = np.bincount(item)[item] > 1
    item, owner = item[common], owner[common]
    item = np.unique(item, return_inverse=True)[1] if len(item) else item
    shared = np.zeros((len(sets), len(sets)), np.float64)
    step = max(1, MATRIX_CELLS // len(sets))
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, step):
        a, b = np.searchsorted(item, (low, low + step))
        member = np.zeros((step, len(sets)), np.float32)
        member[item[a:b] - low, owner[a:b]] = 1
        shared += member.T @ member
    return shared


def block_links(
    ids: np.ndarray, copies: np.ndarray, bands: np.ndarray, sets: list[np.ndarray], part: np.ndarray, band: int, across: bool, similarity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links among texts that met in ``band``, as (a, b, links of a) rows that keep every connection.

    ``ids`` ascend. With ``across``, only texts of different parts are compared.
    """
    sizes = np.array([len(s) for s in sets], float)
    shared = shared_counts(sets)
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
    np.fill_diagonal(linked, False)
    for k in range(band):  # pairs that met in an earlier band are verified there
        linked &= bands[:, k, None] != bands[:, k]
    if across:
        linked &= part[:, None] != part
    here = np.arange(len(ids))
    root = np.where(linked.any(axis=1), np.minimum(linked.argmax(axis=1), here), here)
    while (root[root] != root).any():
        root = root[root]
    a, b = np.nonzero(np.triu(linked & (root[:, None] != root)))  # what the roots alone don't connect
    more = np.unique(np.stack([root[a], root[b]], axis=1), axis=0)
    links = linked @ copies
    keep = links > 0
    return (np.concatenate([ids[keep], ids[more[:, 0]]]), np.concatenate([ids[root][keep], ids[more[:, 1]]]),
            np.concatenate([links[keep], np.zeros(len(more), np.int64)]))


BLOCK = ["band", "value", "low", "high"]


def _verify(similarity: float):
    """A function from the texts of some blocks to their links."""

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates([*BLOCK, "text_id"]).sort_values([*BLOCK, "text_id"], ignore_index=True)
        blocks = rows[BLOCK].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero((blocks[1:] != blocks[:-1]).any(axis=1)) + 1, [len(rows)]])
        ids, copies, part = (rows[c].to_numpy(np.int64) for c in ("text_id", "copies", "part"))
        grams, bands = rows["grams"].to_numpy(), rows["bands"].to_numpy()
        found = []
        for i, j in zip(cuts[:-1], cuts[1:]):
            if j - i > 1:
                band, _, low, high = blocks[i]
                found.append(block_links(ids[i:j], copies[i:j], np.stack(bands[i:j]), list(grams[i:j]), part[i:j], int(band), low != high, similarity))
        a, b, links = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return pd.DataFrame({"a": a, "b": b, "links": links})

    return verify


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links, row_key, chosen.

    Two texts are linked if the Jaccard similarity of their sets of
    ``words``-word runs is at least ``similarity``. ``class_id`` is the
    smallest doc_id that can be reached by links; ``n_links`` counts the
    linked rows, copies included. Texts with fewer words have one run of all
    their words. Null reads as empty; texts without words are linked only to
    equal texts. ``chosen`` marks one row of each class, the one with the
    smallest doc_id, and ``row_key`` identifies a row by its id and text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bands = band_count(similarity, recall)
    text = F.coalesce(F.col("text"), F.lit(""))
    signed = map_texts(docs, text, {"doc_id": F.col("doc_id"), "content": F.md5(text), "row_key": row_key()}, "n_grams long, bands array<long>", _signatures(words, bands, ROWS))
    # Row numbers stay as they are once written.
    signed = signed.checkpoint().withColumn("row_id", F.monotonically_increasing_id())
    first = F.min_by(F.struct("row_id", "doc_id", "n_grams", "bands"), F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    texts = signed.groupBy("content").agg(first.alias("first"), F.count("*").alias("copies")).select(
        "content", F.col("first.row_id").alias("text_id"), "first.doc_id", "first.n_grams", "first.bands", "copies").checkpoint()

    met = texts.select("text_id", "n_grams", F.posexplode("bands").alias("band", "value"))
    groups = met.groupBy("band", "value").agg(
        F.count("*").alias("size"), F.sum("n_grams").alias("grams"), F.min("text_id").alias("least"), F.bit_xor(F.xxhash64("text_id")).alias("members")
    ).where("size > 1")
    # The same texts may meet in many bands; the first one is enough.
    groups = groups.groupBy("size", "least", "members").agg(F.min_by(F.struct("band", "value", "grams"), "band").alias("g"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_TEXTS, F.col("g.grams") / BLOCK_GRAMS)).cast("int")
    groups = groups.select("g.band", "g.value", "g.grams", blocks.alias("blocks")).checkpoint()
    tasks = 1 + int(groups.agg(F.sum(F.col("grams") * F.col("blocks"))).first()[0] or 0) // TASK_GRAMS
    groups = groups.drop("grams")
    places = met.join(groups, ["band", "value"]).groupBy("text_id").agg(F.collect_list(F.struct("band", "value", "blocks")).alias("places"))

    wanted = texts.join(places, "text_id").select(F.col("content").alias("wanted"), F.col("doc_id").alias("first_id"), "text_id", "copies", "bands", "places")
    source = docs.select("doc_id", text.alias("text"), F.md5(text).alias("content"))
    # With the id in the key, the copies of a text go to many tasks.
    source = source.join(wanted.hint("shuffle_hash"), (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    keep = {c: F.col(c) for c in ("text_id", "copies", "bands", "places")}
    sets = map_texts(source, F.col("text"), keep, "grams array<long>", _gram_sets(words))
    placed = sets.select("text_id", "copies", "bands", "grams", F.explode("places").alias("p")).select(
        "text_id", "copies", "bands", "grams", "p.*", F.pmod(F.xxhash64("text_id"), F.col("p.blocks")).cast("int").alias("part"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.withColumn("other", other).select(
        "text_id", "copies", "bands", "grams", "band", "value", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    task = F.pmod(F.xxhash64(*BLOCK), F.lit(tasks))
    found = placed.groupBy(task.alias("task")).applyInPandas(_verify(similarity), "a long, b long, links long").checkpoint()

    classes = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    by_text = texts.join(links, "text_id", "left").join(classes, F.col("text_id") == F.col("node"), "left").select(
        "content", "text_id", "doc_id", F.coalesce("component", "text_id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copies")
    by_text = by_text.checkpoint()
    heads = by_text.groupBy("component").agg(
        F.min_by(F.struct("text_id", "doc_id"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("head"), F.count("*").alias("texts"))
    by_text = join_values(by_text, heads, "component", "texts", by_text.count()).select("content", "head", "n_links", "copies").checkpoint()
    return join_values(signed.select("doc_id", "row_key", "row_id", "content"), by_text, "content", "copies", signed.count()).select(
        "doc_id", F.col("head.doc_id").alias("class_id"), "n_links", "row_key", (F.col("row_id") == F.col("head.text_id")).alias("chosen"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, the row with the smallest doc_id, unchanged."""
    chosen = similar_texts(docs).where("chosen").select(F.col("row_key").alias("chosen_key"))
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    rows = rows.join(chosen.hint("shuffle_hash"), F.col("row_key") == F.col("chosen_key"))
    # Rows equal in id and text share a key; one of them stays.
    place = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(0)))
    return rows.withColumn("place", place).where("place = 1").select("row.*")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return similar_texts(read_documents(spark, source_dir)).select("doc_id", "class_id", "n_links")
