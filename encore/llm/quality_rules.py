"""Quality rules: fixed limits, then robust outliers of each language and source.

Every text gets exact word, line and symbol counts. Texts that are too short
or mostly repeat themselves fail at once. The others are compared with the
bulk of the texts of their language and source: a minimum-covariance-
determinant estimate gives centre and spread of the densest three quarters,
and a text whose transformed statistics lie too far away by Mahalanobis
distance is rejected. The estimate of a group leans on that of its language,
and that on the estimate of all texts, the more the fewer rows it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.spans import Texts
from encore.llm.text_maps import map_texts, read_documents
from encore.llm.text_statistics import PUNCTUATION, UPPER, word_statistics
from encore.operators.hot_keys import join_values
from encore.session import checkpoint_root

MIN_WORDS = 50
#: Spread below which a statistic counts as noise; most clean texts have, say, no symbol at all.
LEAST_SPREAD = {"word_length": 0.25, "symbol_rate": 0.3, "upper_rate": 0.05, "punctuation_rate": 0.03, "repetition": 0.1}
STATISTICS = list(LEAST_SPREAD)
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Median of the chi-squared distribution with as many degrees of freedom as statistics.
CHI2_MEDIAN = 4.351
SHARE = 0.75
STEPS = 5
#: An estimate from this many rows counts as much as the one it leans on.
PRIOR_ROWS = 30
BINS_PER_DOUBLING = 16


def _describe(texts: Texts) -> list[pa.Array]:
    s = word_statistics(texts)
    chars = np.maximum(s["word_chars"], 1)
    words = np.maximum(s["words"], 1)
    statistics = [
        s["word_chars"] / words,
        np.log((s["symbols"] + 0.01 * words) / words),
        texts.sums(UPPER.astype(np.int64)) / chars,
        texts.sums(PUNCTUATION.astype(np.int64)) / chars,
        np.sqrt(s["repeat_words"] / words),
    ]
    counts = [s[k] for k in ("words", "word_chars", "symbols", "dup_lines", "repeat_words")]
    return [pa.array(x, pa.int64()) for x in counts] + [pa.array(x, pa.float64()) for x in statistics]


def _distance(centre: str = "centre", inverse: str = "inverse") -> F.Column:
    """Squared Mahalanobis distance; ``inverse`` holds the rows of the inverse covariance one after another."""
    gap = [F.col(k) - F.col(centre)[i] for i, k in enumerate(STATISTICS)]
    n = len(gap)
    return sum((gap[i] * gap[j] * F.col(inverse)[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Per group the medians, a diagonal covariance from the quartiles, and its number of rows."""
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(k, [0.25, 0.5, 0.75], 1000).alias(k) for k in STATISTICS], F.count("*").alias("rows"))
    spread = [F.greatest((F.col(k)[2] - F.col(k)[0]) / 1.349, F.lit(LEAST_SPREAD[k])) for k in STATISTICS]
    inverse = [1 / (s * s) if i == j else F.lit(0.0) for i, s in enumerate(spread) for j in range(len(spread))]
    return quartiles.select("group", F.array(*[F.col(k)[1] for k in STATISTICS]).alias("centre"), F.array(*inverse).alias("inverse"), "rows")


def _from_moments(bins: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of a group's nearest rows, from the moments of its distance bins."""
    bins = bins.sort_values("bin")
    n, k = bins["n"].to_numpy(float), len(STATISTICS)
    taken = max(1, int(np.searchsorted(np.cumsum(n), SHARE * n.sum(), side="right")))
    moments = np.stack(bins["moments"].to_numpy())[:taken].sum(axis=0)
    count = n[:taken].sum()
    centre = moments[:k] / count
    covariance = moments[k:].reshape(k, k) / count - np.outer(centre, centre)
    covariance += np.diag(np.square([LEAST_SPREAD[s] for s in STATISTICS]))
    # The median distance tells later how far this is from normal data.
    at = bins["bin"].to_numpy()[min(int(np.searchsorted(np.cumsum(n), 0.5 * n.sum())), len(n) - 1)]
    median = 2.0 ** ((at + 0.5) / BINS_PER_DOUBLING) - 1
    return pd.DataFrame({"group": [bins["group"].iloc[0]], "centre": [centre], "inverse": [np.linalg.inv(covariance).ravel()],
                         "rows": [int(n.sum())], "median": [median]})


def _concentrate(rows: DataFrame, estimate: DataFrame, total: int) -> DataFrame:
    """One step of the estimate: refit every group on the rows nearest to its last estimate.

    Rows are summed up by distance bin before they leave their task, so a
    group costs a few hundred rows in the shuffle however large it is.
    """
    last = estimate.select("group", "centre", "inverse", "rows")
    near = join_values(rows, last, "group", "rows", total).withColumn("bin", F.floor(F.log2(1 + F.greatest(_distance(), F.lit(0.0))) * BINS_PER_DOUBLING))
    products = [F.col(a) * F.col(b) for a in STATISTICS for b in STATISTICS]
    sums = [F.sum(x) for x in [*[F.col(k) for k in STATISTICS], *products]]
    moments = near.groupBy("group", "bin").agg(F.count("*").alias("n"), F.array(*sums).alias("moments"))
    return moments.groupBy("group").applyInPandas(
        _from_moments, "group string, centre array<double>, inverse array<double>, rows long, median double"
    )


def _leaning(own: str, wider: str, part: str) -> F.Column:
    """``part`` of an estimate, drawn towards that of a wider group.

    Averaging inverse covariances lets the narrower spread decide, so that a
    few outliers in a small group don't excuse each other.
    """
    weight = F.col(f"{own}.rows") / (F.col(f"{own}.rows") + PRIOR_ROWS)
    return F.zip_with(F.col(f"{own}.{part}"), F.col(f"{wider}.{part}"), lambda a, b: weight * a + (1 - weight) * b).alias(part)


def _fit(candidates: DataFrame) -> DataFrame:
    """Number of rows, centre, inverse covariance and median distance of every group in ``candidates``."""
    rows = candidates.select(F.explode(F.array("group", "language", "all")).alias("group"), *STATISTICS)
    total = rows.count()
    estimate = _first_estimate(rows).checkpoint()
    for _ in range(STEPS):
        estimate = _concentrate(rows, estimate, total).checkpoint()
    fits = estimate.select("group", F.struct("rows", "centre", "inverse", F.array("median").alias("median")).alias("fit"))
    levels = candidates.select("group", "language", "all").distinct()
    for level in ("group", "language", "all"):
        levels = levels.join(fits.select(F.col("group").alias(level), F.col("fit").alias(f"{level}_fit")), level)
    parts = ("centre", "inverse", "median")
    levels = levels.withColumn("language_fit", F.struct(*[_leaning("language_fit", "all_fit", p) for p in parts]))
    return levels.select("group", "group_fit.rows", *[_leaning("group_fit", "language_fit", p) for p in parts])


def quality_verdicts(docs: DataFrame, cutoff: float = 60.0) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): its counts and whether to keep it.

    ``base_failed``: fewer than 50 words, or over half of the words in
    repeated 3-word windows. ``kept``: not ``base_failed``, and the squared
    distance from the bulk of its language and source is at most ``cutoff``
    (in units where the group's median distance is that of normal data). Null
    and empty texts fail for want of words. A null language or source is a
    value of its own. The few rows of a small group are judged mostly by the
    estimate of their language, or of all rows if that has few too.
    """
    checkpoint_root(docs.sparkSession)
    group = F.concat(F.lit("source"), F.to_json(F.struct(F.col("lang").alias("a"), F.col("source").alias("b"))))
    language = F.concat(F.lit("language"), F.to_json(F.struct("lang")))
    fields = COUNTS + "".join(f", {k} double" for k in STATISTICS)
    # Stored with every row: joins on a literal would be planned as cross joins.
    levels = {"group": group, "language": language, "all": F.lit("all")}
    rows = map_texts(docs, F.col("text"), {"doc_id": F.col("doc_id")} | levels, fields, _describe)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).checkpoint()

    candidates = rows.where(~F.col("base_failed"))
    judged = join_values(candidates, _fit(candidates).checkpoint(), "group", "rows", candidates.count())
    scale = F.greatest(F.col("median")[0] / CHI2_MEDIAN, F.lit(1.0))
    judged = judged.withColumn("distance", _distance() / scale)
    judged = judged.unionByName(rows.where("base_failed"), allowMissingColumns=True)
    keep = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         keep.alias("kept"), "distance")


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdicts of every document."""
    return quality_verdicts(read_documents(spark, source_dir))
