"""Replay stored tables through streaming jobs to test them on historical data before deployment."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.filesystem import Folder
from tillhouse.plans.parallel import map_concurrently
from tillhouse.plans.scratch import temporary_folder
from tillhouse.session import session_settings
from tillhouse.streaming.feeds import read_parquet_stream

Job = Callable[..., StreamingQuery]


class _ReplaySource:
    """A table staged as Parquet files, which are moved into a watched folder batch by batch."""

    def __init__(self, table: DataFrame, path: str, min_files: int) -> None:
        rows_per_file = math.ceil(table.count() / min_files)
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/held")
        self._folder = Folder(table.sparkSession, path)
        self._folder.make("landed")
        self.files = [
            name for name in self._folder.names("held") if name.endswith(".parquet")
        ]
        self.feed = read_parquet_stream(
            table.sparkSession, f"{path}/landed", table.schema
        )

    def release(self, batch_index: int, num_batches: int) -> None:
        start, end = (
            len(self.files) * i // num_batches for i in (batch_index, batch_index + 1)
        )
        for name in self.files[start:end]:
            self._folder.move(f"held/{name}", f"landed/{name}")


def _run_to_completion(
    jobs: Sequence[Job], streams: Sequence[DataFrame], state_partitions: int
) -> None:
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
    queries = []
    try:
        with session_settings(streams[0].sparkSession, settings):
            for job in jobs:
                queries.append(job(*streams))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(tables: Sequence[DataFrame], *jobs: Job, batches: int = 3) -> None:
    """Stream every row of ``tables``, unchanged, through each job in ``batches`` batches.

    Each job is called with one stream per table. It stops after each batch and restarts for the
    next, so a replay also exercises checkpoint recovery.
    """
    spark = tables[0].sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    with temporary_folder(spark, "replay") as temp_dir:
        sources = map_concurrently(
            spark,
            lambda index: _ReplaySource(
                tables[index], f"{temp_dir}/{index}", batches * num_cores
            ),
            range(len(tables)),
        )
        # The state partition count is fixed on a query's first run, so size it to the input data.
        state_partitions = max(
            num_cores, *(len(source.files) // batches for source in sources)
        )
        for batch_index in range(batches):
            for source in sources:
                source.release(batch_index, batches)
            _run_to_completion(
                jobs, [source.feed for source in sources], state_partitions
            )
