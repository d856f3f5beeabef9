"""Spark session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are computed in UTC, adaptive
# execution re-plans joins and splits skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot sensor's join even where an aggregate follows and needs one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress well, so few megabytes fill a task's memory. Tasks stay small; larger inputs get more of them.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hearthcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return use_settings(spark)


def use_settings(spark: SparkSession) -> SparkSession:
    """Set the package defaults that a running session can still take; every job relies on them."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the checkpoint folder named by the session (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``). A local session that names none gets
    a folder under its warehouse directory; on a cluster that is an error.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = warehouse.rstrip("/") + "/hearthcast-checkpoints"
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/hearthcast/runs/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create one small text file (a run record or commit marker); never replaces a file.

    The text is written under a hidden name first and then renamed, so a stopped
    writer never leaves an empty or partial file. Returns False when ``path``
    already exists: the first writer of a marker wins.
    """
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath):
        return False
    draft, _ = _fs(spark, f"{hpath.getParent().toString()}/.{hpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(draft, hpath))


def add_pointer(spark: SparkSession, folder: str, target: str) -> None:
    """Publish ``target``, a finished folder, among the pointers in ``folder``."""
    write_text(spark, f"{folder}/{uuid.uuid4().hex}", target)


def find_pointer(spark: SparkSession, folder: str) -> str | None:
    """A published folder that still exists, or None; pointers to missing folders are passed over."""
    for name in list_names(spark, folder):
        target = read_text(spark, f"{folder}/{name}").strip()
        if target and path_exists(spark, target):
            return target
    return None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` that are not hidden (empty when it does not exist)."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(hpath))
    return sorted(name for name in names if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small text file from the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
