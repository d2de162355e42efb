"""From raw documents to packed training sequences.

``run(spark, source_dir)`` takes the ``documents`` table through all stages.
Each stage is written as Parquet in the cluster's shared folder and read again
by the next one, so that a lost executor never costs more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import line_dedup, mixing, near_duplicates, packing, toxicity
from encore.llm.text_maps import read_documents
from encore.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject toxic documents."""
    return toxicity.drop_toxic_documents(spark, docs, source_dir)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete passages that an earlier document has."""
    return line_dedup.drop_repeated_passages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all token ids in sequences of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", remove_repeated_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed pieces of all documents that come through the stages."""
    docs = read_documents(spark, source_dir)
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
