"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast, partition
# coalescing, skew splitting), UTC timestamps, and removal of checkpoint files once their
# frames are garbage (staged fan-outs write checkpoints).
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "orebody", driver_memory: str = "8g"
) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Reads the context's checkpoint directory or ``spark.checkpoint.dir``. When neither is
    set, a local-mode session gets a fresh folder of its own (on a single machine the local
    disk is the shared storage); a cluster session must have one configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # remote (Connect) sessions expose no SparkContext
        sc = None
    if sc is None:
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orebody-work-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def stage(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Materialise ``df`` once for several later uses.

    ``reliable=True`` writes it to the shared checkpoint folder (``checkpoint()``): lineage is
    cut and a lost executor costs a re-read, not a recomputation. Otherwise it is persisted in
    executor memory and disk, and lost blocks are recomputed from lineage.
    """
    if reliable:
        shared_work_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def staged_rows(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df`` written once to a folder of their own and read back.

    The folder lies under the shared work folder and is removed at the end of the block.
    """
    spark = df.sparkSession
    folder = f"{shared_work_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        remove_folder(spark, folder)
