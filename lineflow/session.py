"""Session settings and the shared work folder used for checkpoints and job tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every lineflow job is written for: adaptive execution (runtime
# coalescing and skew-join splitting) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpointed rows are deleted once no DataFrame uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# State kept off the JVM heap, for streams whose state has no natural bound
# (the running word count over an open vocabulary).  Watermarked windows
# and per-province totals stay small and run faster on the default store.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "lineflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    Add :data:`ROCKSDB_STATE_CONF` to ``conf`` for a long-running word count
    over a large vocabulary.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Temporary folders made here, by application.
_own_roots: dict[str, str] = {}


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that holds checkpoints, stream state and job tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder; on a cluster the
    setting is required, because a machine-local folder would not survive
    the loss of an executor.
    """
    app = spark.conf.get("spark.app.id", "")
    root = spark.conf.get("spark.checkpoint.dir", None) or _own_roots.get(app) or _context_checkpoint_dir(spark)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = _own_roots[app] = tempfile.mkdtemp(prefix="lineflow-")
    if not _context_checkpoint_dir(spark):
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`checkpoint_root` for one run of a job."""
    return f"{checkpoint_root(spark)}/lineflow/{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Cut the lineage: save ``df`` under :func:`checkpoint_root`, keeping partitions and row order.

    Used where one result feeds several passes (which must see the same
    rows in the same partitions) or is both written and returned.  A lost
    executor then re-reads the saved partitions instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
