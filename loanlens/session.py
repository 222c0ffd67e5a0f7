"""Spark session settings used by the jobs.

Adaptive query execution stays on: it coalesces small shuffle partitions,
splits skewed join partitions and switches join strategies from runtime
sizes.  Checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``; only when none is named does a job fall back to a
folder under the session's warehouse, which on a cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "loanlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    On a cluster, pass a generous ``spark.sql.shuffle.partitions`` (for a
    100 TB book, several thousand): adaptive execution merges partitions
    that turn out small and splits skewed join partitions, but it cannot
    split a partition that was too large to begin with.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Coalesce shuffle output towards the advisory size rather than
        # keeping as many small partitions as there are cores.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # What streams remember may outgrow memory.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session, set from the cluster setting.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    ``_checkpoints`` folder under ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local[") and sc.master != "local" and warehouse.startswith(("/", "file:")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        named = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_dir(spark)
