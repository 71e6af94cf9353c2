"""Shared sources, sinks and trigger configuration for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flagfall.sources.daily_files import with_batch_limit
from flagfall.sources.tables import JournaledTable
from flagfall.workspace import checkpoint


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, processing each file once.

    If ``batch_bytes`` is set, a backlog is split into micro-batches of about that size.
    """
    reader = with_batch_limit(spark.readStream.schema(schema), batch_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def build_upsert_writer(
    aggregated: DataFrame, table: JournaledTable
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation's updated rows in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch must be computed exactly once, even when replayed, for Spark to commit its state.
        table.upsert(str(batch_id), checkpoint(batch_df))

    table.create()
    return aggregated.writeStream.outputMode("update").foreachBatch(upsert_batch)


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger of a streaming job.

    By default the job processes all available data and stops, to be rerun by a scheduler. If
    ``every`` is set, e.g. to ``"10 minutes"``, it keeps running on a processing-time trigger.
    """

    progress_folder: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .start()
        )
