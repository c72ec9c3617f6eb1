"""Session settings and the shared working folder the jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and partition
# counts at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings sized for a cluster with ``total_cores`` executor cores.

    Start with about three shuffle partitions per core and let adaptive
    execution coalesce them toward 128 MB each; read input splits of up to
    256 MB; split a skewed join partition once it is five times the median and
    over 256 MB. Window groups (one symbol's history, one date's cross-section
    aggregate) are small, so these sizes keep every task well inside executor
    memory, and sorts and window buffers spill beyond it.
    """
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streams keep one row of state for each bar: on disk, with only changes written at each step.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("tickerlake")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    # Let Spark remove this session's checkpoint files once nothing refers to them.
    settings["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and where job
    outputs are staged). In local mode, when it is unset, a fresh folder is
    created on this machine, which is the only machine involved.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tickerlake-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/tickerlake/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df.checkpoint()`` into the shared folder, setting it on the context if needed."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)
