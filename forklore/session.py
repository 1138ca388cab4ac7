"""Spark session settings that the jobs rely on.

Timestamps in the tables are instants, so the session zone is pinned to UTC.
Adaptive execution stays on: it turns a join into a broadcast only once the
measured size of a shuffled side is below `spark.sql.adaptive.autoBroadcastJoinThreshold`,
and it splits skewed shuffle partitions (one assignment can hold a large share of
all files), so no job has to guess table sizes up front.
"""

from __future__ import annotations

import atexit
import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Coalesced partitions aim at max(this, shuffle size / cores): on large
    # shuffles the second term decides; on small but compute-heavy ones (edit
    # distances) this keeps every core busy instead of one.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "forklore",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs that cut lineage or keep streaming state write below it, so that a lost
    executor never takes state with it. The setting must name storage every
    node can reach; it is read from the session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. When none is set and Spark runs inside
    this one process, a new local folder serves; on a cluster a missing setting
    is an error, since executors could not read each other's files."""
    try:
        return checkpoint_dir(spark)
    except ValueError:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's checkpoint folder for files that
    one job writes and reads again. The folder is removed when the process ends."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    if not _WRITTEN:
        atexit.register(_remove_written, spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration())
    _WRITTEN.append(path)
    return path


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet below the session's checkpoint folder and read it
    back, cutting its lineage: every later use reads the written files, and a
    lost executor costs a re-read, not a recomputation of everything before.
    Each call writes a new folder, so concurrent jobs never share one."""
    return written_table(df, scratch_path(df.sparkSession, name))


def written_table(df: DataFrame, path: str) -> DataFrame:
    """`df` written as Parquet to the new folder `path` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_scratch(spark: SparkSession, *paths: str) -> None:
    """Delete folders named by `scratch_path` in this process before it ends, for jobs that go
    over a table many times. Spark drops the shuffle files of DataFrames that are gone when
    the driver collects its garbage, so that is asked for too."""
    for path in paths:
        _WRITTEN.remove(path)  # an error for any other folder
        _delete(spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), path)
    gc.collect()
    spark.sparkContext._jvm.System.gc()


_WRITTEN: list[str] = []


def _delete(jvm, hadoop_conf, path: str) -> None:
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(hadoop_conf).delete(target, True)


def _remove_written(jvm, hadoop_conf) -> None:
    """Delete the folders that this process wrote, through Hadoop's file system.
    Works after the session has stopped too, as its JVM lives until the process ends."""
    for path in _WRITTEN:
        _delete(jvm, hadoop_conf, path)
