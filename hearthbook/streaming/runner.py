"""Helpers for reading tables as streams and running micro-batch jobs.

Rows can arrive months late and duplicates arbitrarily far apart. All of them must be handled, so no
job sets a watermark. Previously seen IDs stay in Spark's state store indefinitely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthbook.schema import Table
from hearthbook.session import session_settings
from hearthbook.sources.storage import Folder, ScratchFolder, materialise

# Use RocksDB so that the deduplication state does not have to fit in memory.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningJob:
    """A started streaming job: its ``query``, and a ``result`` that can be read at any time."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the result."""
        self.query.awaitTermination()
        return self.result()


def read_stream(
    spark: SparkSession,
    landing_path: str,
    table: Table,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``landing_path`` as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_increment is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.parquet(str(landing_path))


def first_arrivals(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate ``stream`` by ``key``, keeping the first row to arrive.

    On a stream, Spark shuffles every row to its state partition before dropping duplicates, so a
    heavily duplicated key would skew one task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {
                    "position": np.arange(batch.num_rows),
                    **{col_name: batch[col_name] for col_name in key},
                }
            )
            first_positions = keys.group_by(key, use_threads=False).aggregate(
                [("position", "min")]
            )
            yield batch.take(first_positions["position_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def start(
    stream: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint in ``folder``.

    Each micro-batch is materialised, so it is computed once and has a known size. It is passed in
    the job's session, because a stateful stream's session has no adaptive query execution (AQE) to
    handle skewed keys. After a restart, the last micro-batch may be replayed with the same ID.

    ``every`` is the trigger interval, such as '1 minute'. If it is None, the query processes all
    available data and then terminates. State is kept in RocksDB unless the session configures
    another state store provider.
    """
    scratch_folders: list[ScratchFolder] = []

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        scratch_folders.append(ScratchFolder.of(folder.spark))
        with scratch_folders[-1].in_use():
            process_batch(materialise(batch_df, folder.spark), batch_id)
        # Keep the latest scratch folder: a stage that AQE discarded may still be reading from it.
        if len(scratch_folders) > 1:
            scratch_folders.pop(0).remove()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    with session_settings(
        spark,
        {
            name: spark.conf.get(name, default)
            for name, default in _STATE_STORE_SETTINGS.items()
        },
    ):
        return writer.start(checkpointLocation=f"{folder.path}/progress")
