"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# JSON objects that repeat a field name are valid (RFC 8259 only says names
# SHOULD be unique); like most JSON readers we keep the last occurrence.
_REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the decoders need. Idempotent and cheap."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A setting that holds only for queries started inside."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints, replay outputs and lineage cuts below it,
    so they survive the loss of an executor. It must be set by the deployment
    (tests set their own).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running jobs"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/pulsewatch/{name}/{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to a fresh table below the checkpoint root and read it back.

    Cuts lineage like ``checkpoint()`` (any executor can reread the table), but
    runs the plan once and keeps column pruning and real size statistics.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROWS_PER_TASK = 500_000


def parts_for(df: DataFrame, rows: int | None = None) -> int:
    """Into how many parts to deal the rows of ``df``, so that a task's memory stays the same however many there are.

    Unless their number is given, the rows are counted, which only reads file footers unless ``df`` filters or joins.
    """
    return max(-(-(df.count() if rows is None else rows) // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)


class Workspace:
    """Stored tables that one job needs for a while; leaving the ``with`` block deletes them.

    Whatever the job returns must be stored outside of it first, as plans that
    still read a deleted table fail.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Like the function ``store``, but only until the block ends."""
        path = scratch_path(self._spark, name)
        self._made.append(path)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        for made in self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that Spark reaches under the path."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of a partition column that a stored table has, read from its folder names; none if there is no table."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
    return sorted(f.getPath().getName().split("=", 1)[1] for f in found or [])


def ship_by_value(module_name: str) -> None:
    """Serialize a module's functions into Python tasks by value.

    Executors then need only pandas, numpy and pyspark, not this package on
    their path; used for the few modules whose functions run inside tasks.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Put a small binary file below the checkpoint root and have every executor fetch it.

    Tasks find it with ``SparkFiles.get`` under the returned name. The store is
    reached through Spark's own file systems, never through a local folder.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "files") + f"-{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    out.write(content)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()
