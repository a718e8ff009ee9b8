"""Materialize intermediate results on shared storage so that they survive executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.filesystem import Folder
from tillhouse.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once it is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if unset.

    Local mode falls back to a temporary directory. On a cluster the setting is required, because
    a local directory would be lost with its node.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder under the checkpoint directory and delete it on exit."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    name = f"{label}-{uuid.uuid4().hex}"
    checkpoint_dir.make(name)
    try:
        yield f"{checkpoint_dir.path}/{name}"
    finally:
        checkpoint_dir.discard(name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Use for aggregates that are read repeatedly."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(
    df: DataFrame,
    label: str,
    folder: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Prefer this to :func:`checkpoint` for large results, as Parquet is compressed and prunable.
    Pass a :func:`temporary_folder` if nothing that the caller returns still reads the table.
    """
    spark = df.sparkSession
    path = f"{folder}/{label}" if folder else scratch_path(spark, label)
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes intermediate tables, all of which are deleted on exit.

    Any result read after the ``with`` block must be saved separately with :func:`checkpoint` or
    :func:`write_scratch_table`.
    """
    step_ids = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/step-{next(step_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    with temporary_folder(spark, label) as folder, session_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield store
