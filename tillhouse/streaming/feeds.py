"""Streaming file sources and a helper for starting queries on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import session_settings
from tillhouse.sources.uploads import (
    BINARY_FILE_SCHEMA,
    KindRules,
    as_uploads,
    exclude_skipped_files,
)
from tillhouse.sources.zone import Zone

# Maximum bytes per micro-batch when processing a backlog.
DEFAULT_BATCH_BYTES = 64 * 1024**3

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir`` with the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_dir)
    )


def read_upload_stream(
    spark: SparkSession,
    source_dir: str,
    kind_rules: KindRules = (),
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream files anywhere under ``source_dir`` as uploads, excluding empty and hidden files."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).load(source_dir)
    return as_uploads(exclude_skipped_files(files, source_dir), kind_rules)


def start(
    writer: DataStreamWriter,
    zone: Zone,
    job_name: str,
    every: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start or resume the query for ``job_name``, checkpointing alongside its output tables.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes all
    available files and stops. ``large_state`` uses RocksDB instead of the heap, for state that
    grows with the number of tickets.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_settings(zone.spark, _ROCKSDB_STATE_SETTINGS if large_state else {}):
        return triggered_writer.option(
            "checkpointLocation", f"{zone.root}/_checkpoints/{job_name}"
        ).start()
