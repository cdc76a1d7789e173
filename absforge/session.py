"""Spark session settings and the shared work folder.

Jobs that must write (sinks, checkpoints, staged tables) put their files under the folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session; a local session without
one gets a fresh temporary folder, which is only acceptable on a single machine.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Article files are tens of kilobytes; keep Arrow batches to the parser small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    # Running token counts can hold tens of millions of keys: keep streaming state off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "absforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="absforge-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty, uniquely named folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/work/" + name + "-" + uuid.uuid4().hex[:12]


def materialize(df: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet in the shared checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint (it survives lost executors), and being
    columnar, each consumer reads only its columns.
    """
    path = work_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_path(uri: str) -> str:
    """Strip a 'file:' scheme so a local path can be handed to Python file APIs."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def makedirs(path: str) -> None:
    os.makedirs(local_path(path), exist_ok=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers (once per application).

    Operators that run Python on executors (the XML parser, the shard codec, the shard writer)
    call this, so jobs work without installing the package on every node.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import absforge
    package_dir = os.path.dirname(os.path.abspath(absforge.__file__))
    archive_dir = tempfile.mkdtemp(prefix="absforge-pyfiles-")
    archive = shutil.make_archive(os.path.join(archive_dir, "absforge"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="absforge")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
