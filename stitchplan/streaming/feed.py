"""Source configuration and checkpointing shared by all streaming jobs.

Spark replays a micro-batch if the query stopped before committing it. Every job writes to a
:class:`KeyedTable`, which uses the batch ID to skip replays, giving exactly-once results. There
are no watermarks: ERP rows can arrive months late and must not be dropped.

All state and lookup tables are bucketed, and a micro-batch reads only the buckets for its keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stitchplan.functions.expressions import create_empty_df
from stitchplan.sources.erp import Erp, table_path
from stitchplan.sources.schemas import SCHEMAS, SourceError
from stitchplan.storage.keyed_table import BucketedTable, KeyedTable
from stitchplan.storage.scratch import new_scratch_path, stored


@dataclass(frozen=True)
class Feed:
    """Configuration for a streaming job.

    Attributes:
        folder: Directory for the job's checkpoint and tables. Restarting with the same directory
            resumes the job. If unset, the job starts fresh in the shared scratch directory.
        inbox: Input directory, where new files arrive under ``<table>.parquet``. Defaults to the
            source directory.
        bytes_per_batch: Maximum input size per micro-batch, which also bounds each task's input.
        files_per_batch: Maximum number of files per micro-batch. Overrides ``bytes_per_batch``.
        every: Trigger interval, such as ``"5 minutes"``. If set, the job runs until it is stopped.
            If ``None``, it processes all available data and exits.
    """

    folder: str | None = None
    inbox: str | None = None
    bytes_per_batch: int = 4 * 2**30
    files_per_batch: int | None = None
    every: str | None = None


class StreamingJob:
    """A single run of a streaming job."""

    def __init__(self, erp: Erp, feed: Feed):
        self._erp = erp
        self._feed = feed
        self._spark = erp.spark
        self.folder = feed.folder or new_scratch_path(erp.spark, "stream")

    def table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        """Return a state or output table for this job, bucketed by the first key."""
        return KeyedTable(self._spark, f"{self.folder}/{name}", schema, keys)

    def standing(
        self, name: str, build_df: Callable[[], DataFrame], bucket_column: str
    ) -> BucketedTable:
        """Return a static snapshot table, built on the first run and reused on restarts."""
        table = BucketedTable(self._spark, f"{self.folder}/{name}", bucket_column)
        if table.mark is None:
            table.append(build_df(), "built")
        return table

    def read(self, table: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        if not (self._feed.inbox or self._erp.require(table).has_files(table)):
            raise SourceError(
                f"Table {table} is not in a folder, so its stream needs an inbox"
            )
        reader = self._spark.readStream.schema(SCHEMAS[table])
        if self._feed.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._feed.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self._feed.bytes_per_batch)
        # Use a glob so the path can also match a single file; a plain path must be a directory.
        return reader.parquet(
            table_path(self._feed.inbox or self._erp.folder, f"{{{table}}}")
        )

    def run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Run the streaming query, calling ``handler`` with each micro-batch and its ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Checkpoint so that stateful operators run exactly once, whatever the handler does. The
            # union rebinds the batch to the job's session, where adaptive query execution is on.
            handler(
                create_empty_df(self._spark, batch_df.schema).union(stored(batch_df)),
                batch_id,
            )

        trigger_interval = self._feed.every
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
