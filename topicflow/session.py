"""Session helpers: a tuned SparkSession and the shared folder for checkpoints.

Durable state (stream checkpoints, cut lineage, staged tables) lives under the folder the
cluster names in ``spark.checkpoint.dir``. It must be on storage every executor and the
driver can reach; this module never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Streaming copy removal keeps one state row per kept record; RocksDB holds that
    # state off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Remove reliable-checkpoint files of cut lineages once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "topicflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with adaptive execution on and UTC session time."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the driver and all executors"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's durable state."""
    return f"{checkpoint_root(spark)}/topicflow/{name}-{uuid.uuid4().hex[:12]}"
