"""Run a streaming query that commits each micro-batch as one store version, exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotabook.sources.schemas import Table
from quotabook.sources.scratch import scratch_scope
from quotabook.sources.store import Store

Progress = Mapping[str, int]

# By default Spark ignores files more than a week older than the newest one, such as a restored backlog.
_UNLIMITED_FILE_AGE = "100000d"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a folder of log files, read oldest first with no file age limit.

    With a trigger `interval` such as "1 minute" the stream keeps running. Without one it processes all
    available files and stops, and can be resumed later from its checkpoint.
    """

    location: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = (
            spark.readStream.schema(table.ddl)
            .format(self.file_format)
            .option("maxFileAge", _UNLIMITED_FILE_AGE)
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.location)


def start_publishing(
    stream_df: DataFrame,
    source: FileStreamSource,
    store: Store,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, Progress], object],
) -> StreamingQuery:
    """Call `handle_batch` on each micro-batch; it must publish the given progress marker with its changes.

    Spark may replay the last batch after a restart. It is skipped if the marker shows it was already committed.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so batch ids are tracked separately for each checkpoint.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store.refresh()
        if store.progress(query_id) != batch_id:
            with scratch_scope(store.spark):
                handle_batch(batch_df, {query_id: batch_id})

    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(run_batch).trigger(**trigger).start()
