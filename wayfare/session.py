"""Session construction and lineage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs in this package: adaptive execution re-plans
# joins and coalesces shuffle partitions at run time and splits skewed join
# partitions; RocksDB keeps streaming state off the JVM heap; Spark removes
# its own checkpoint files once the checkpointed data is no longer used.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "wayfare",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOT: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode (one machine, whose
    disk is the shared storage), a temporary folder made once per process is
    used instead; a cluster without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        if not _LOCAL_ROOT:
            _LOCAL_ROOT.append(tempfile.mkdtemp(prefix="wayfare-"))
        return _LOCAL_ROOT[0]
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that write intermediate "
                       "tables need a shared folder")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/wayfare/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Long multi-stage jobs call this between stages so that a lost executor
    recomputes from the checkpoint rather than from the raw feeds.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2,
                min_partitions: int = 8) -> dict[str, str]:
    """Settings sized to the input: shuffle partitions start at about one
    per ``partition_bytes`` of input (adaptive execution then coalesces
    small ones toward the same advisory size) and file splits match, so a
    task's share of a shuffle or scan fits comfortably in executor memory.

    For 100 TB and 256 MiB this starts at about 400,000 shuffle partitions;
    the per-job shuffle is usually far smaller after filtering and
    projection, and adaptive coalescing reduces it at run time.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
