"""Session settings and the shared work folder.

Jobs that must cut lineage or stage intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared
storage on a cluster, so staged tables survive the loss of any executor.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI SQL, adaptive execution
# (runtime join re-planning, skew splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sendlist", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The checkpoint folder configured for this session, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, choosing one only when none is configured.

    A cluster must name shared storage in ``spark.checkpoint.dir``; only a
    local-mode session (tests, a laptop) falls back to a fresh temporary folder.
    """
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sendlist jobs")
    local = tempfile.mkdtemp(prefix="sendlist-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def shared_root(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir`` (or this session's checkpoint folder)."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (named or ensure_checkpoint_dir(spark)).rstrip("/")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fixed, named folder under the shared root, the same for every run."""
    return f"{shared_root(spark)}/sendlist/{name}"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's files."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/sendlist/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``, from the file system's content summary (no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


# Input bytes per shuffle partition. Column pruning, filters and partial
# aggregation leave shuffles carrying a fraction of the input, so 2 GiB of
# input gives shuffle partitions of a few hundred megabytes; adaptive
# execution coalesces the ones that turn out smaller.
TARGET_PARTITION_BYTES = 2 * 1024**3
# Upper bound: beyond this the map x reduce block count, not partition size,
# limits the shuffle.
MAX_SHUFFLE_PARTITIONS = 50_000


def size_shuffle_partitions(
    spark: SparkSession,
    paths: list[str],
    target_bytes: int = TARGET_PARTITION_BYTES,
    max_partitions: int = MAX_SHUFFLE_PARTITIONS,
) -> int:
    """Raise ``spark.sql.shuffle.partitions`` to about one partition per ``target_bytes`` of input.

    The size comes from the file system's content summaries (no data is
    read). The setting is only ever raised, never lowered below what the
    session already asks for, and never above ``max_partitions``. Returns the
    value in effect.
    """
    total = sum(folder_bytes(spark, p) for p in paths)
    wanted = min(max_partitions, max(1, -(-total // target_bytes)))
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
        return wanted
    return current


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created earlier in the same run (staging and superseded state only)."""
    local = local_path(path)
    if local is not None:
        shutil.rmtree(local, ignore_errors=True)
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
