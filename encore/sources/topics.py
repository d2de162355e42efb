"""Reading raw topics in the envelope schema.

A topic is read from its earliest record, either from files (parquet or
JSON lines holding the five envelope columns) or from Kafka. Whole-row copies
of one record, the same (partition, seq) delivered twice, are collapsed by
``distinct_records``; nothing else is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import ENVELOPE, ENVELOPE_COLUMNS

SCAN_PARTITIONS = "spark.encore.scanPartitions"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster; takes the place of a folder wherever topics are read or written."""

    servers: str
    name: str


def envelope(df: DataFrame) -> DataFrame:
    """Project and cast any DataFrame carrying the envelope columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def read_topic(spark: SparkSession, path: str | KafkaTopic, fmt: str = "parquet") -> DataFrame:
    """Batch read of one topic stored as files, with the explicit envelope schema.

    Decoding runs in the scan's tasks. Where a topic is stored as a few huge
    row groups, set ``spark.encore.scanPartitions`` to spread its records
    round-robin over so many tasks first, at the price of a shuffle.
    """
    if isinstance(path, KafkaTopic):
        return read_kafka_topic(spark, path.servers, path.name)
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(ENVELOPE)
    df = envelope(reader.load(path))
    partitions = int(spark.conf.get(SCAN_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df


def read_topic_stream(
    spark: SparkSession, path: str | KafkaTopic, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a topic; in a folder, new files are new records.

    ``max_files_per_trigger`` limits what a micro-batch takes: files of a
    folder, or records of a Kafka topic.
    """
    if isinstance(path, KafkaTopic):
        limit = {"maxOffsetsPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
        return read_kafka_topic(spark, path.servers, path.name, streaming=True, **limit)
    reader = spark.readStream.format(fmt).schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return envelope(reader.load(path))


def kafka_envelope(df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source onto the envelope."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("ts"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("seq"),
    )


def read_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = False, **options: str
) -> DataFrame:
    """Read a Kafka topic from its earliest offset into the envelope.

    Needs the Kafka connector on the classpath.
    """
    src = spark.readStream if streaming else spark.read
    reader = (
        src.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_envelope(reader.load())


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: copies share (partition, seq) and are whole-row equal.

    Because copies are whole-row equal, ``distinct`` collapses them; it plans
    as a hash aggregate with a map-side partial step and no sort.
    """
    return df.distinct()


def topic_records(df: DataFrame) -> DataFrame:
    """The stored records of a topic, copies collapsed, everything else kept."""
    return distinct_records(df.select(*ENVELOPE_COLUMNS))
