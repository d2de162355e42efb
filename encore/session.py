"""Session settings and the shared work folder.

Jobs never pick a machine-local folder on a cluster: durable state (stream
checkpoints, materialised intermediate tables, progress markers) goes under
the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Where streams keep their state, whatever the session's default: list and map
# state exist only there. It keeps state outside the JVM's heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A micro-batch then stores only what changed in the state, not whole state files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings every job relies on. AQE re-plans joins from measured sizes
# (broadcast only when the measured side is small) and splits skewed join
# partitions; UTC keeps day boundaries stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **STATE_STORE_CONF,
    "spark.ui.enabled": "false",
    # Remove checkpoint files of scans once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "encore", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, name: str) -> str | None:
    value = spark.sparkContext.getConf().get(name, None)
    if value:
        return value
    try:
        return spark.conf.get(name)
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``. Only a local-mode session that has
    none gets a fresh folder of its own (the machine is then the cluster).
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="encore-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder under the checkpoint root for one run of a job; its first write makes the folder."""
    return f"{checkpoint_root(spark)}/encore-{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]):
    """Use ``conf`` inside the block, then what the session had before."""
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions inside the block, without changing the session."""
    with _settings(spark, {} if n is None else {"spark.sql.shuffle.partitions": str(n)}):
        yield


@contextmanager
def stream_state(spark: SparkSession, partitions: int | None):
    """Settings for the state of streaming queries started inside the block.

    A streaming query copies the session when it starts. Its stateful operators
    keep that number of shuffle partitions and that kind of state store for the
    life of the checkpoint, so a session with other defaults runs them too.
    """
    with _settings(spark, STATE_STORE_CONF), shuffle_partitions(spark, partitions):
        yield
