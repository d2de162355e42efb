"""Toxicity by a classifier chain over the words of a text.

The categories are predicted one after another. Each has a linear model of
its own, which sees the words of the text and the probabilities of the
categories before it. While learning, those probabilities come from models
that did not see the row (out-of-fold), as they will for new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.quality_model import bounded_sample
from encore.llm.spans import WHITESPACE, Texts, chunks, list_array, row_ids
from encore.llm.text_maps import bound_batches, map_texts, read_documents
from encore.llm.text_statistics import DIGITS, PUNCTUATION
from encore.session import checkpoint_root

#: At most about this many labelled rows are learnt from.
MAX_LABELLED = 12_000
#: Word features kept for each category, those that tell its label best.
MAX_FEATURES = 160
#: Besides the whole word, its beginnings of so many bytes are features, which catches inflected forms.
BEGINNINGS = (3, 4, 5, 6)
BREAKS = WHITESPACE | PUNCTUATION | DIGITS
FOLDS = 5
#: Texts above this probability are rejected. On held-out rows this catches more toxic texts than one half does, at few clean ones.
REJECTED = 0.4


def _word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature hash) of every word and word beginning."""
    start, end, counts = texts.tokens(BREAKS)
    row = row_ids(counts)
    spans = [texts.hash_spans(start, end)]
    for n in BEGINNINGS:
        # The length keeps a beginning apart from a whole word of the same letters.
        spans.append(texts.hash_spans(start, np.minimum(start + n, end)) ^ np.uint64(n))
    return np.tile(row, len(spans)), np.concatenate(spans)


def _distinct_features(texts: Texts) -> list[pa.Array]:
    row, h = _word_features(texts)
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
    return [list_array(h[new].view(np.int64), np.bincount(row[new], minlength=texts.rows), pa.int64())]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept, which isn't shrunk."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w = w + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-3:
            break
    return w


def apply_logistic(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -np.inf, 30)))


@dataclass
class Chain:
    """``features`` are sorted hashes; ``weights`` has one linear model per category."""

    features: np.ndarray
    weights: list[np.ndarray]

    def predict(self, words: np.ndarray) -> np.ndarray:
        """Probabilities (rows, categories) from a 0/1 matrix (rows, features)."""
        seen = words
        for w in self.weights:
            seen = np.hstack([seen, apply_logistic(w, seen)[:, None]])
        return seen[:, words.shape[1] :]


def fit_chain(features: np.ndarray, words: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> Chain:
    """Fit one model per column of ``labels``; ``fold`` says which part each row is held out with.

    A category without examples of both labels can't be learnt; its probability is 0 for every text.
    """
    weights, seen = [], words
    for y in labels.T:
        if len(np.unique(y)) < 2:
            weights.append(np.append(np.zeros(seen.shape[1]), -np.inf))
            seen = np.hstack([seen, np.zeros((len(y), 1))])
            continue
        weights.append(fit_logistic(seen, y))
        held_out = np.full(len(y), y.mean())
        for k in np.unique(fold):
            rest = fold != k
            if rest.any():
                held_out[~rest] = apply_logistic(fit_logistic(seen[rest], y[rest]), seen[~rest])
        seen = np.hstack([seen, held_out[:, None]])
    return Chain(features, weights)


def _choose_features(rows: DataFrame, categories: list[str], limit: int) -> np.ndarray:
    """The word features whose presence differs most between the two labels of a category."""
    n = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts = rows.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(f"in_{c}") for c in categories]).where("n >= 5")
    chosen: set[int] = set()
    for c in categories:
        share = (n[c] or 0) / max(n["n"], 1)
        if 0 < share < 1:
            surprise = F.pow(F.col(f"in_{c}") - F.col("n") * share, 2) / (F.col("n") * share * (1 - share))
            best = counts.orderBy(surprise.desc(), "word").limit(limit)
            chosen |= {r["word"] for r in best.select("word").collect()}
    return np.sort(np.array(list(chosen), np.int64).view(np.uint64))


def _presence(row: np.ndarray, h: np.ndarray, rows: int, features: np.ndarray) -> np.ndarray:
    """The 0/1 matrix (rows, features)."""
    matrix = np.zeros((rows, len(features)), np.float32)
    if len(features):
        likely = np.zeros(1 << 16, bool)
        likely[features >> np.uint64(48)] = True
        hit = likely[h >> np.uint64(48)]
        row, h = row[hit], h[hit]
        at = np.minimum(np.searchsorted(features, h), len(features) - 1)
        found = features[at] == h
        matrix[row[found], at[found]] = 1
    return matrix


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], max_labelled: int = MAX_LABELLED) -> Chain:
    """Learn the chain from about ``max_labelled`` rows of ``labels`` (doc_id and a 0/1 column per category)."""
    checkpoint_root(docs.sparkSession)
    known = labels.where(" and ".join(f"{c} is not null" for c in ["doc_id", *categories]))
    known = known.groupBy("doc_id").agg(*[F.max(F.col(c).cast("int")).alias(c) for c in categories])
    sample = F.broadcast(bounded_sample(known, max_labelled).withColumnRenamed("doc_id", "labelled_id"))
    labelled = docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("labelled_id"))
    keep = {c: F.col(c) for c in ["doc_id", *categories]}
    rows = map_texts(labelled, F.lower("text"), keep, "words array<long>", _distinct_features).checkpoint()
    features = _choose_features(rows, categories, MAX_FEATURES)
    known_words = F.array(*[F.lit(int(x)) for x in features.view(np.int64)]).cast("array<long>")
    small = rows.select("doc_id", *categories, F.array_intersect("words", known_words).alias("words")).orderBy("doc_id").toArrow()
    lists = small["words"].combine_chunks()
    counts = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, int)
    words = _presence(row_ids(counts), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), len(counts), features)
    y = np.stack([small[c].to_numpy().astype(float) for c in categories], axis=1)
    return fit_chain(features, words, y, np.arange(len(counts)) % FOLDS)


def toxicity_scores(docs: DataFrame, chain: Chain, categories: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` and one probability per category, named after it.

    Null and empty texts get the probabilities of a text without known words.
    """
    def score(texts: Texts) -> list[pa.Array]:
        row, h = _word_features(texts)
        found = chain.predict(_presence(row, h, texts.rows, chain.features))
        return [pa.array(p.astype(float)) for p in found.T]

    fields = ", ".join(f"{c} double" for c in categories)
    return map_texts(docs, F.lower("text"), {c: F.col(c) for c in keep}, fields, score)


def label_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two judgements people have made, in chain order: junk (quality 0), then toxic."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def document_toxicity(spark: SparkSession, source_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Every document's id, category probabilities and whether it is rejected as toxic."""
    docs = read_documents(spark, source_dir) if docs is None else docs
    categories = ["junk", "toxic"]
    chain = learn_toxicity(docs, label_categories(spark, source_dir), categories)
    scores = toxicity_scores(docs, chain, categories, ["doc_id"])
    return scores.select("doc_id", F.col("junk").alias("junk_score"), F.col("toxic").alias("toxic_score"), (F.col("toxic") > REJECTED).alias("toxic"))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that aren't toxic, unchanged. One pass scores each text and lets it through or not.

    Null and empty texts stay. Without toxic examples among the labels every document stays.
    """
    categories = ["junk", "toxic"]
    chain = learn_toxicity(docs, label_categories(spark, source_dir), categories)
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [np.zeros(0, bool)]
            for _, _, texts in chunks(batch.column(batch.num_columns - 1)):
                row, h = _word_features(texts)
                clean.append(chain.predict(_presence(row, h, texts.rows, chain.features))[:, -1] <= REJECTED)
            kept = pa.RecordBatch.from_arrays(batch.columns[:-1], schema.names)
            yield kept.filter(pa.array(np.concatenate(clean)))

    bound_batches(spark)
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    return docs.select(*columns, F.lower(F.col("text").cast("string")).alias("lowered")).mapInArrow(run, schema)
