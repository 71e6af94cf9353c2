"""Shared storage for intermediate results, and sizing configuration for operators.

Intermediate results are written to storage that every executor can access, so they survive
executor loss.
"""

import math
import re
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.files import staging_folder

SHARED_FOLDER_CONF = "spark.checkpoint.dir"
SLICE_ROWS_CONF = "spark.flagfall.sliceRows"
BROADCAST_BYTES_CONF = "spark.flagfall.broadcastBytes"
_FALLBACK_FOLDER_CONF = "spark.flagfall.fallbackFolder"
_RUN_FOLDER_CONF = "spark.flagfall.runFolder"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per key for a single task to sort."""
    return int(spark.conf.get(SLICE_ROWS_CONF, "500000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum stored size, in bytes, of a lookup table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(16 * 1024 * 1024)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``; very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_num_partitions(
    spark: SparkSession, total_size: float, size_per_task: float
) -> int:
    """Return the session's shuffle partition count, raised if needed to meet ``size_per_task``."""
    return max(
        math.ceil(total_size / size_per_task),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration with ``values``, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    Only a local session may leave both unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or spark.conf.get(
        _FALLBACK_FOLDER_CONF, None
    )
    if not folder:
        folder = sc.getCheckpointDir()
        if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF} to a folder that all executors can reach"
            )
        folder = folder or tempfile.mkdtemp(prefix="flagfall-")
        spark.conf.set(_FALLBACK_FOLDER_CONF, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the shared folder."""
    return f"{spark.conf.get(_RUN_FOLDER_CONF, None) or get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary data and checkpoints on exit, invalidating their DataFrames."""
    shared_folder = get_shared_folder(spark)
    with staging_folder(spark, shared_folder) as folder, settings(
        spark, {_RUN_FOLDER_CONF: folder}
    ):
        spark.sparkContext.setCheckpointDir(folder)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(shared_folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that all downstream readers see identical data."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to enable pruning and size statistics.

    Upstream shuffle files are cleaned up immediately, since nothing will read them again.
    The data is written to the shared folder unless an unused ``path`` is given.
    """
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "rows")
    with settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
