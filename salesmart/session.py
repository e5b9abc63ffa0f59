"""Spark session settings and the shared work folder.

Jobs that keep state between runs (published tables, merge targets, stream
checkpoints, lineage cuts) write below one shared folder. On a cluster that
folder is the one the cluster names in ``spark.checkpoint.dir``; it must be
visible to every executor. Only a local session without that setting gets a
fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "salesmart", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings every job here relies on.

    The time zone must be UTC: ``loaded_at`` is a UTC instant and month
    closes and export days are taken in UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder shared by the driver and all executors, the same for every session.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Spark
    itself checkpoints into a new random folder below it for every context,
    so state that must outlive a session is kept beside those folders, not
    in them. A local session without the setting gets a new private folder;
    a cluster session without it is an error, because a machine-local folder
    is not visible to the other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        folder = tempfile.mkdtemp(prefix="salesmart-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "jobs that keep state write below it"
    )


def work_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's state below the shared root, found again by later sessions.

    With ``fresh`` a new, unique folder is returned, so a run never reads
    what an earlier run left behind.
    """
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return os.path.join(shared_root(spark), "salesmart", leaf)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows as earlier ones
    (for example positions computed from a sampled range partitioning), and
    where recomputation after a lost executor must not change results.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


def _delete_at_end(spark: SparkSession, path: str) -> None:
    """Have Hadoop's file system delete ``path``, a folder made in this run, when the driver process ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared one, and read back.

    Later steps then read the same rows however often they run, also after
    an executor is lost, and the work before is done once. The folder goes
    when the application ends.
    """
    spark = df.sparkSession
    path = work_folder(spark, name, fresh=True)
    df.write.parquet(path)
    _delete_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)
