"""Running a vectorised function over every text of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from encore.llm.spans import Texts, chunks

BATCH_BYTES = "33554432"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes too, so that very long texts don't meet in one batch."""
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    docs: DataFrame, text: Column, keep: dict[str, Column], fields: str, compute: Callable[[Texts], list[pa.Array]]
) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, then the ``fields`` that ``compute`` returns.

    ``compute`` gets about a megabyte of texts at a time and returns one Arrow
    array per field. Null texts read as empty.
    """
    bound_batches(docs.sparkSession)
    names = [f"k{i}" for i in range(len(keep))]
    source = docs.select(*[c.alias(n) for n, c in zip(names, keep.values())], text.cast("string").alias("text"))
    added = _parse_datatype_string(fields)
    schema = StructType([StructField(k, source.schema[n].dataType) for n, k in zip(names, keep)] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = [compute(part) for _, _, part in chunks(batch.column(batch.num_columns - 1))]
                columns = [pa.concat_arrays([part[i] for part in parts]) for i in range(len(added))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], schema.names)

    return source.mapInArrow(run, schema)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def row_key() -> Column:
    """Identifies a row by its doc_id and text; a null text counts as an empty one."""
    return F.md5(F.concat_ws("\n", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("text", F.lit(""))))


def learning_row(doc_id: Column, modulus: int, held_out: int) -> Column:
    """True for rows a model may learn from: crc32 of the id as text, mod ``modulus``, isn't ``held_out``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus != held_out, F.lit(False))
