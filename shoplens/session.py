"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs at any size: adaptive execution re-plans joins
# from runtime sizes, splits skewed join partitions and coalesces small
# shuffle partitions; UTC keeps date parts of timestamps stable. Streaming
# state (the dedup stream keeps one entry per distinct line) lives in RocksDB,
# on executor disk rather than the JVM heap, and is checkpointed as changes.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shoplens", extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings.

    On a cluster pass the cluster's master and a shuffle partition count near
    two to three times the total executor cores; leave ``spark.checkpoint.dir``
    to the cluster's shared folder.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session gets a fresh temporary folder; on a cluster
    that is an error, as executors would each write to their own disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` in the shared folder."""
    root = shared_folder(spark)
    return f"{root}/shoplens-runs/{job}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that Spark itself uses for ``path``, and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, place = file_system(spark, path)
    return bool(fs.exists(place))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, place = file_system(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(place)) if fs.exists(place) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file that others see whole or not at all."""
    fs, place = file_system(spark, path)
    _, unfinished = file_system(spark, f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}")
    out = fs.create(unfinished, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(unfinished, place):
        raise FileExistsError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, place = file_system(spark, path)
    stream = fs.open(place)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
