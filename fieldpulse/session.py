"""Spark session helpers: recommended settings and shared scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

# Settings the jobs are written for.  Adaptive execution lets Spark turn a
# sort-merge join into a broadcast join when a side turns out small at run
# time, coalesce small shuffle partitions and split skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "fieldpulse",
                  shuffle_partitions: int = 8,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster pass the master of the cluster manager and a shuffle
    partition count sized to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Scratch folders made by this process and not yet deleted.
_SCRATCH: set[str] = set()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages by checkpointing there, and jobs that need a
    scratch area put their run folders below it, so every executor can
    reach the files.  On a cluster it fails when the setting is absent: a
    machine-local folder would not survive the loss of an executor.
    In local mode, where driver and executors share one machine, an unset
    folder is replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (for example on HDFS or object storage)")
        folder = tempfile.mkdtemp(prefix="fieldpulse-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/fieldpulse-{purpose}-{uuid.uuid4().hex[:12]}"
    _SCRATCH.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run made (see :func:`scratch_folder`)."""
    if path not in _SCRATCH:
        raise ValueError(f"not a scratch folder of this run: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _SCRATCH.discard(path)


def drop_all_scratch(spark: SparkSession) -> None:
    """Delete every scratch folder this run made.  Call it when the results
    have been written: DataFrames that read intermediate tables end with it."""
    for path in sorted(_SCRATCH):
        drop_scratch(spark, path)


def checkpointed(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` computed once and written as a Parquet table in the shared
    checkpoint folder (``path``, a scratch folder, if given); returns the
    table read back.

    Later plans read the written copy, so a reused intermediate result is
    not recomputed by every branch, lineage stays short, and a lost
    executor re-reads files instead of rerunning the whole chain.  Unlike
    an RDD checkpoint of an uncached DataFrame, the plan runs once, and the
    planner sees the real file sizes of the result.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


# Largest size in memory of a side that is broadcast to every executor.
BROADCAST_MAX_BYTES = 128 << 20


def bytes_in_memory(df: DataFrame) -> int:
    """Size of a table of numbers, dates and texts as Spark's joins hold it: a
    row header and eight bytes a column, with the texts' own bytes."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    row = sum(texts, F.lit(16 + 8 * len(df.columns)))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast a (checkpointed) side only when its measured size is within a
    bound; beyond it the join stays a shuffle join."""
    return F.broadcast(df) if bytes_in_memory(df) <= max_bytes else df


# Rows that one task generates when tables are expanded (grids, rasters, tiles).
GENERATED_ROWS = 1 << 16


def spread(df: DataFrame, rows_to_generate: int, *keys: str) -> DataFrame:
    """``df`` over as many tasks as the rows that are about to be generated from
    it need.  A small table sits in one task, which would otherwise generate
    them all.  Beyond the session's number of shuffle partitions tasks grow
    first, up to 256 times as many rows each."""
    wanted = -(-rows_to_generate // GENERATED_ROWS)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(1, min(wanted, usual), wanted >> 8), *keys)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``fieldpulse`` importable in Python workers.

    Zips the package once per application and hands it to ``addPyFile``,
    which copies it to every executor.  Needed only by the steps that run
    Python inside tasks (scene image encoding and decoding).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="fieldpulse-lib-"), "fieldpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
