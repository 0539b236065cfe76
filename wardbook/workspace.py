"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from posixpath import normpath
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Paths written by this module within the innermost scratch scope.
_written_paths: ContextVar[list[str]] = ContextVar("written")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wardbook-")
    if normpath(urlparse(folder).path) not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/wardbook/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files :func:`checkpointed` or :func:`materialized` wrote in the block."""
    folders = []
    token = _written_paths.set(folders)
    try:
        yield
    finally:
        _written_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, folders):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage. Best for narrow DataFrames reused in full."""
    get_shared_folder(rows.sparkSession)
    rows = rows.checkpoint()
    _written_paths.get([]).append(
        rows._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return rows


def measured(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Return the :func:`checkpointed` rows and aggregates over them, for iterative algorithms."""
    rows = checkpointed(rows)
    return (
        rows,
        rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


def materialized(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet. Best for wide DataFrames that benefit from column pruning."""
    spark = spark or rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    _written_paths.get([]).append(folder)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> None:
    """Run one Spark job per item concurrently, since a single small job underuses the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    for future in futures:
        future.result()
