"""Session-level helpers: the shared checkpoint folder, scratch paths and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_scratch_roots: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    The folder is read from the session, so a cluster uses the folder its operators
    configured. When the session names none, a folder inside the warehouse takes its place, but on
    a cluster only if the warehouse is in shared storage: with a `file:` warehouse each machine
    would write to its own disk, so that raises ValueError.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def _file_system(spark: SparkSession, folder: str):
    """Hadoop's handle of a folder and of the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path, files = _file_system(spark, folder)
    return files.exists(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder with all it holds. Callers pass only folders that this process has made."""
    path, files = _file_system(spark, folder)
    files.delete(path, True)


def _scratch_root(spark: SparkSession) -> str:
    """One folder per application below the checkpoint folder, removed when its driver ends."""
    application = spark.sparkContext.applicationId
    if application not in _scratch_roots:
        root = f"{checkpoint_dir(spark).rstrip('/')}/gridlake-{uuid.uuid4().hex}"
        path, files = _file_system(spark, root)
        files.mkdirs(path)
        files.deleteOnExit(path)
        _scratch_roots[application] = root
    return _scratch_roots[application]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path below the checkpoint folder for intermediate files of one run."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame now, keep it as Parquet in shared storage, and return it as read back.

    This cuts the lineage: a lost executor costs a read, not the work before it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Up to this many partitions, a task writes rows as they come, with one open file for each.
OPEN_PARTITIONS = 16


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within the block, partitioned tables are written without sorting each task's rows by partition.

    A sort holds all rows of a task in memory. Rows of further partitions are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


# Rows of long texts or sets that a Python worker gets at a time.
ROWS_AT_ONCE = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run within the block hand Python workers at most ROWS_AT_ONCE rows at a time.

    Both Spark and the worker hold a whole batch in memory, which for long texts is much by default.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(previous), ROWS_AT_ONCE) if int(previous) > 0 else ROWS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


@contextmanager
def stored_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like write_once, but the stored rows are removed at the end of the with block.

    Long-running streams would otherwise gather files with every batch. If the block fails, the rows stay.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    yield df.sparkSession.read.schema(df.schema).parquet(path)
    delete_folder(df.sparkSession, path)
