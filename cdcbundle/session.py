"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings the jobs rely on.  Duplicate JSON keys keep their last value, as
# the decoding rules require; adaptive execution re-plans joins, coalesces small
# shuffle partitions and splits skewed ones at run time.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def builder(master: str | None = None, app_name: str = "cdcbundle", shuffle_partitions: int | None = None):
    """Return a SparkSession builder with the settings the jobs rely on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **REQUIRED_CONF}.items():
        b = b.config(k, v)
    b = b.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def ensure_decoding_conf(spark: SparkSession) -> None:
    """Apply the SQL settings the decoder's semantics depend on."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; it is never invented.
    Only a local-mode session without the setting (as in tests) gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    root = tempfile.mkdtemp(prefix="cdcbundle-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    For rows that are read more than once after costly decoding.  Callers select
    the columns they need first, so only those are written.
    """
    root, context = checkpoint_root(df.sparkSession), df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cdcbundle/{name}/{uuid.uuid4().hex}"
