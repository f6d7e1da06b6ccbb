"""Write streams to tables with exactly-once semantics across restarts."""

import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartilha.operators.versions import latest_per_key
from cartilha.scratch import cached
from cartilha.session import default_settings
from cartilha.sources.merge import merge_into
from cartilha.sources.table import Table

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 60
_MIN_STATE_PARTITIONS = 8

# Use RocksDB to keep per-series state off the executor heap. Row count tracking is disabled because
# it costs an extra lookup per entry.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's output location, checkpoint location, trigger and timeout.

    By default the job processes all available data and stops, which suits scheduled runs. With an
    `interval` such as '30 seconds' it keeps running on a processing-time trigger. In both modes,
    `stop_after_seconds` limits the run; an interrupted batch is reprocessed in the next run.
    """

    output_folder: str
    progress_folder: str
    interval: str | None = None
    stop_after_seconds: float = math.inf

    def append(self, df: DataFrame, table: Table) -> Table:
        """Append a stream to `table`. The file sink's log hides files of uncommitted batches."""
        writer = (
            table.gather(df).writeStream.format("parquet").option("path", table.path)
        )
        self._run(
            df.sparkSession, writer.partitionBy(*table.partition_by), large_state=False
        )
        return table

    def upsert(
        self, df: DataFrame, table: Table, key: Sequence[str], count_col: str
    ) -> Table:
        """Upsert a streaming aggregate into `table`. `count_col` must increase monotonically.

        The row with the highest count is the latest for its key, so replaying a batch after a
        restart is idempotent. A batch rewrites each affected partition as a single file, so
        partitions must have a small, bounded number of rows.
        """

        def repartition_for_write(output_df: DataFrame) -> DataFrame:
            return output_df.repartition(*table.partition_by)

        def deduplicate(combined_df: DataFrame) -> DataFrame:
            return repartition_for_write(latest_per_key(combined_df, key, [count_col]))

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            if table.exists(batch_df.sparkSession):
                with cached(batch_df):
                    merge_into(table, batch_df, deduplicate)
            else:
                table.replace_partitions(repartition_for_write(batch_df))

        self.for_each_batch(df, write_batch)
        return table

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        large_state: bool = False,
    ) -> None:
        """Pass each batch's new or updated rows to `write_batch`, which must be idempotent."""
        writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
        self._run(df.sparkSession, writer, large_state)

    def _run(
        self, spark: SparkSession, writer: DataStreamWriter, large_state: bool
    ) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer.option("checkpointLocation", self.progress_folder).trigger(**trigger)
        with default_settings(spark, _stream_settings(spark, large_state)):
            query = writer.start()
        try:
            self._follow(query)
        finally:
            query.stop()

    def _follow(self, query: StreamingQuery) -> None:
        """Wait until the query terminates or the timeout expires, logging completed batches."""
        deadline = time.monotonic() + self.stop_after_seconds
        terminated, last_logged_id = False, -1
        while not terminated and (seconds_left := deadline - time.monotonic()) > 0:
            terminated = query.awaitTermination(
                math.ceil(min(seconds_left, _REPORT_INTERVAL_SECONDS))
            )
            for progress in query.recentProgress:
                if progress.batchId > last_logged_id and progress.numInputRows:
                    last_logged_id = progress.batchId
                    n_rows = progress.numInputRows
                    log.info(
                        "%s: batch %d read %d",
                        self.output_folder,
                        last_logged_id,
                        n_rows,
                    )


def _stream_settings(spark: SparkSession, large_state: bool) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    return {
        # Every batch commits each state partition, so more partitions than cores only adds latency.
        "spark.sql.shuffle.partitions": str(max(cores, _MIN_STATE_PARTITIONS)),
        # No job here uses a watermark, so no-data micro-batches have nothing to do.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **(_LARGE_STATE_SETTINGS if large_state else {}),
    }
