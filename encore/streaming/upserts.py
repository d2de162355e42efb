"""A stored current table kept up to date by merging changelog increments.

The stored table keeps, per key, the last record by order received so far,
tombstones included (marked ``deleted``): keeping a tombstone's order is
what stops a late, older version from bringing a deleted key back. The
current table is the stored rows that are not deleted.

The table is split by a hash of the key. A merge writes only the parts in
which keys arrived, in a folder named by its increment number, and then a list
of the files that make up the new version; the version counts once that list
has been written. Merging the same increment again writes the same version
from the same inputs, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.changelog import latest_by_key
from encore.plans.catalog import keyed_versions
from encore.schemas import ATTRIBUTE_FIELDS, ATTRIBUTES
from encore.session import stream_state
from encore.sources.topics import KafkaTopic, read_topic_stream

#: Parts of a stored table.
PARTS = 64
# Spark writes this file when a write job commits.
COMMITTED = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of a stored table that finished writing."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/" + COMMITTED)):
            out.append(int(name[2:]))
    return sorted(out)


def read_stored(spark: SparkSession, table: str, fields: Sequence[str], version: int | None = None) -> DataFrame | None:
    """The stored rows (tombstones included) at a version, default the latest."""
    versions = committed_versions(spark, table)
    if version is not None:
        versions = [v for v in versions if v <= version]
    if not versions:
        return None
    return spark.read.parquet(f"{table}/v={versions[-1]}")


def current_parts(spark: SparkSession, table: str, version: int | None = None) -> dict[int, int]:
    """For each part of a split table, the version that wrote it last; at most one entry per part."""
    listed = read_stored(spark, f"{table}/parts", (), version)
    return dict(listed.select("part", "written").collect()) if listed is not None else {}


def _read_parts(spark: SparkSession, table: str, parts: dict[int, int]) -> DataFrame | None:
    return spark.read.parquet(*[f"{table}/rows/v={v}/part={p}" for p, v in parts.items()]) if parts else None


def read_current(spark: SparkSession, table: str, version: int | None = None) -> DataFrame | None:
    """The rows of a split table (tombstones included) at a version, default the latest; None if it has none."""
    return _read_parts(spark, table, current_parts(spark, table, version))


def merge_increment(
    spark: SparkSession, table: str, increment: DataFrame, version: int, fields: Sequence[str] = ATTRIBUTE_FIELDS, parts: int = PARTS
) -> None:
    """Merge decoded, keyed versions into the stored table as ``version``.

    Builds on the latest committed version below ``version``; a key's row is
    replaced only by a record later by order. ``parts`` stays the same for the
    life of a table.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part")
    latest = latest_by_key(increment, fields)
    known = current_parts(spark, table, version - 1)
    touched = [r["part"] for r in latest.select(part).distinct().collect()]
    base = _read_parts(spark, table, {p: known[p] for p in touched if p in known})
    if base is not None:
        latest = latest_by_key(base.unionByName(latest), fields)
    latest.withColumn("part", part).repartition("part").write.partitionBy("part").mode("overwrite").parquet(f"{table}/rows/v={version}")
    now = known | {p: version for p in touched}
    spark.createDataFrame(list(now.items()), "part int, written int").coalesce(1).write.mode("overwrite").parquet(f"{table}/parts/v={version}")


def current_rows(stored: DataFrame, fields: Sequence[str] = ATTRIBUTE_FIELDS) -> DataFrame:
    """Stored rows whose last record is not a tombstone, as the current table."""
    return stored.where(~F.col("deleted")).select("key", *fields, F.col("ts").alias("updated_ts"))


def start_current_table_stream(
    spark: SparkSession, attributes_path: str | KafkaTopic, table: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
):
    """Merge each micro-batch of the attribute changelog into the stored table.

    A copy of a version never replaces it, so copies need no state of their own.
    """
    from encore.streaming.summaries import decoded_stream

    raw = read_topic_stream(spark, attributes_path, max_files_per_trigger=max_files_per_trigger)
    d = decoded_stream(raw, ATTRIBUTE_FIELDS)
    versions = d.where(F.col("reason").isNull() & F.col("key").isNotNull()).select(
        "key", "ts", "partition", "seq", "deleted", *ATTRIBUTE_FIELDS
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_increment(spark, table, batch, batch_id + 1)

    w = versions.writeStream.option("checkpointLocation", f"{checkpoint_dir}/merge").foreachBatch(merge)
    with stream_state(spark, state_partitions):
        return (w.trigger(availableNow=True) if available_now else w).start()


def apply_increments(spark: SparkSession, attributes_raw: DataFrame, table: str, cuts: Sequence) -> None:
    """Merge the changelog in increments split at the given ts cut points."""
    versions = keyed_versions(attributes_raw, ATTRIBUTES)[0]
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]), start=1):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ts") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ts") <= F.lit(hi))
        merge_increment(spark, table, versions.where(cond), i)


