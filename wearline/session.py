"""Session helpers: a configured local session and the shared work folder.

Jobs that must persist a table (feature tables, quarantines, the ledger,
models) write below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by every executor, so a lost executor never loses a
written table.  Only a local session may fall back to a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "wearline") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local master, a
    new private folder is made and set; on a cluster an unset value is an error,
    because a machine-local folder would not survive a lost executor.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write tables")
    folder = tempfile.mkdtemp(prefix="wearline-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/wearline/{job}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    """Plain file-system path of a ``file:`` URI (for Python-side file checks)."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a path without a scheme is on the default file system, as for Spark's readers."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def path_stamp(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of a file or folder (changes when its data changes)."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return "missing"
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"
