"""Language identification by compression.

A text takes the fewest bytes when it is compressed with a dictionary of its
own language. Each language's dictionary is raw sample text for zstandard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text_maps import bound_batches, learning_row, read_documents

#: Sample text per language, and how much of it one document may give.
DICTIONARY_BYTES = 110 << 10
PIECE_CHARS = 1000
#: Texts are compressed in blocks, so that the dictionary counts for all parts of a long one alike.
BLOCK_BYTES = 4 << 10
#: The second-best language must need this share more bytes for a sure answer.
LEAST_MARGIN = 0.02


def letters_only(text: Column) -> Column:
    """The text in lower case without ASCII marks and digits, which say little about its language."""
    return F.translate(F.lower(text), "!\"#$%&()*+,-./0123456789:;<=>?@[\\]^_`{|}~", "")


def language_samples(docs: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Sample text for every language of ``docs`` (doc_id, text, lang), at most ``dictionary_bytes`` each.

    Pieces come from documents chosen by a hash of their id, about as many
    for each language. The most frequent language comes first. Rows without
    language or text give nothing.
    """
    known = docs.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "lang", letters_only(F.col("text")).alias("text"))
    wanted = 4 * dictionary_bytes // PIECE_CHARS
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = known.join(F.broadcast(sizes), "lang").where(place < F.lit(wanted) / F.col("n"))
    # A piece from a place in the text that the hash gives, not always its beginning.
    begin = 1 + F.floor(F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) * F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1000)) / 1000)
    pieces = drawn.select("lang", "n", "doc_id", F.substring("text", begin.cast("int"), F.lit(PIECE_CHARS)).alias("piece"))
    samples: dict[str, bytes] = {}
    for r in pieces.orderBy(F.desc("n"), "lang", F.xxhash64("doc_id", F.lit(2)), "piece").toLocalIterator():
        if len(samples.setdefault(r["lang"], b"")) < dictionary_bytes:
            samples[r["lang"]] += r["piece"].encode() + b"\n"
    return {k: v[:dictionary_bytes] for k, v in samples.items()}


def compressors(samples: dict[str, bytes], level: int = 6) -> dict[str, zstandard.ZstdCompressor]:
    """A compressor per language with its sample as raw-content dictionary."""
    made = {}
    for name, sample in samples.items():
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        made[name] = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False, write_dict_id=False)
    return made


def compressed_sizes(text: bytes, by_language: dict[str, zstandard.ZstdCompressor]) -> list[int]:
    """Bytes that the whole text takes with each dictionary."""
    blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)] if len(text) > BLOCK_BYTES else [text]
    return [sum(len(c.compress(b)) for b in blocks) for c in by_language.values()]


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): lang_pred, score and whether the answer is sure.

    ``score`` runs from 0 to 1 and grows with the margin between the two
    smallest sizes; a narrow margin makes ``sure`` false. Of equal sizes the
    language named first in ``samples`` wins. A text that is null
    or has no letter is "und" with score 0, as is every text when no language
    has been learnt.
    """
    bound_batches(docs.sparkSession)
    names = list(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = compressors(samples)
        for batch in batches:
            found, scores = [], []
            for text, letters in zip(batch.column(1), batch.column(2).to_pylist()):
                if not letters or not names:
                    found.append("und")
                    scores.append(0.0)
                    continue
                sizes = np.array(compressed_sizes(text.as_buffer().to_pybytes(), tools), float)
                best, *others = np.sort(sizes)
                margin = (others[0] - best) / best if others else 1.0
                found.append(names[int(sizes.argmin())])
                scores.append(float(1 - np.exp(-margin / LEAST_MARGIN)))
            sure = [s >= 1 - np.exp(-1) for s in scores]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "sure"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", letters_only(F.col("text")).alias("text"), letters.alias("letters")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, sure boolean")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; one in four, by a hash of the id, is held out from learning."""
    docs = read_documents(spark, source_dir)
    learnable = learning_row(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, language_samples(docs.where(learnable)))
    return found.select("doc_id", (~learnable).alias("held_out"), "lang_pred", "score", "sure")
