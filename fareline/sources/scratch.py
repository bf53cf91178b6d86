"""Working folders that every executor can read, and tables written there to cut lineage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, however it was set.

    A session without one gets a temporary folder if it runs on one machine; on a cluster,
    executors would not see such a folder, so that is an error.
    """
    context = spark.sparkContext
    if folder := context.getCheckpointDir():
        return folder
    folder = context.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="fareline-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder name for one run, under the session's shared checkpoint folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark).rstrip('/')}/fareline/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


#: Files that a task keeps open side by side; only with more folders than this does it sort its rows.
OPEN_FILES = 50
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_lock = threading.Lock()
_writes: dict[str, list] = {}  # by session: the writes under way, and its own setting


@contextmanager
def unsorted_write(spark: SparkSession) -> Iterator[None]:
    """Lets a write into folders by column pass rows on as they come, instead of sorting all rows of a task.

    The session's own setting returns with the end of the last such write.
    """
    session = spark._jsparkSession.sessionUUID()
    with _lock:
        running = _writes.setdefault(session, [0, spark.conf.get(_OPEN_FILES_SETTING)])
        running[0] += 1
        spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        with _lock:
            running[0] -= 1
            if not running[0]:
                spark.conf.set(_OPEN_FILES_SETTING, running[1])
                del _writes[session]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` computed once, written as Parquet to a work folder and read back.

    Later steps neither recompute it nor depend on the executors that made it. The folder
    goes when the session ends.
    """
    spark = df.sparkSession
    folder = work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(path)
    # Spark drops a finished job's shuffle files when the driver collects its garbage, and its
    # scheduler holds on to the last job until it has run another.
    spark.range(1).write.format("noop").mode("overwrite").save()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(folder)
