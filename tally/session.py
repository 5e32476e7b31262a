"""Session set-up and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a local session: few shuffle partitions, adaptive execution,
# UTC timestamps and no web UI.
LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Runtime settings for large inputs.  Shuffles start wide and adaptive
# execution coalesces them to about the advisory size, splits skewed join
# partitions, and broadcasts a join side only when its measured size is under
# the threshold (sort-merge join otherwise).
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession, conf: dict[str, str] = CLUSTER_CONF) -> SparkSession:
    """Apply runtime SQL settings (by default :data:`CLUSTER_CONF`) to a session."""
    for k, v in conf.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: str = "*", app: str = "tally") -> SparkSession:
    """A local session with :data:`LOCAL_CONF`; for tests and small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in LOCAL_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    On a local session where it is unset, a fresh folder under the system's
    temporary directory is made and registered as the checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under :func:`shared_root`."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
