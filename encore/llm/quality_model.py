"""Quality classifier: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.boosted_trees import BoostedTrees, fit_trees
from encore.llm.spans import Texts, list_array
from encore.llm.text_maps import learning_row, map_texts, read_documents
from encore.llm.text_statistics import DIGITS, LOWER, PUNCTUATION, STOPS, SYMBOLS, UPPER, word_statistics
from encore.session import checkpoint_root

#: At most about this many labelled rows are learnt from.
MAX_LABELLED = 20_000


def _features(texts: Texts) -> list[pa.Array]:
    """Statistics that don't depend on what a text is about."""
    s = word_statistics(texts)
    words, chars = np.maximum(s["words"], 1), np.maximum(s["word_chars"], 1)
    sums = {k: texts.sums(t.astype(np.int64)) for k, t in
            {"upper": UPPER, "lower": LOWER, "digit": DIGITS, "stop": STOPS, "punctuation": PUNCTUATION, "symbol": SYMBOLS}.items()}
    columns = [
        np.log1p(s["words"]), s["word_chars"] / words, s["distinct_words"] / words, s["adjacent"] / words,
        s["repeat_words"] / words, s["dup_lines"] / s["lines"], np.log1p(s["words"] / s["lines"]),
        *[sums[k] / chars for k in ("upper", "lower", "digit", "punctuation", "symbol")], sums["stop"] / words,
    ]
    values = np.stack(columns, axis=1).astype(np.float32)
    return [list_array(values.ravel(), np.full(texts.rows, values.shape[1]), pa.float32())]


def bounded_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the labelled rows, the same ones each time, or all if there are fewer."""
    total = labels.count()
    share = min(1.0, max_rows / max(total, 1))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def quality_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the probability that its quality label is 1.

    ``labels`` (doc_id, quality) is what may be learnt from; a sample of about
    ``max_labelled`` rows is used. Null texts score as empty ones. Without any
    label every score is 0.5.
    """
    checkpoint_root(docs.sparkSession)
    described = map_texts(docs, F.col("text"), {"doc_id": F.col("doc_id")}, "features array<float>", _features).checkpoint()
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = F.broadcast(bounded_sample(known, max_labelled))
    rows = described.join(sample, "doc_id").orderBy("doc_id").select("features", "quality").toArrow()
    model = fit_trees(_matrix(rows["features"].combine_chunks()), rows["quality"].to_numpy().astype(float)) if rows.num_rows else None
    return _score(described, model or BoostedTrees(np.zeros((0, 0), int), np.zeros((0, 0)), np.zeros((0, 1)), 0.0))


def _score(described: DataFrame, model: BoostedTrees) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.predict(_matrix(batch.column(1))))], ["doc_id", "score"])

    return described.select("doc_id", "features").mapInArrow(run, f"doc_id {described.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents; one in five, by a hash of the id, is held out from learning."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    learnable = learning_row(F.col("doc_id"), 5, 0)
    scores = quality_scores(read_documents(spark, source_dir), labels.where(learnable))
    return scores.select("doc_id", (~learnable).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
