"""Base class for streaming jobs: a checkpointed query that commits each micro-batch to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayfare.session import using_settings
from wayfare.sources.sinks import quarantine
from wayfare.sources.upsert_table import UpsertTable
from wayfare.storage import exists, short_lived_scratch

# State is never evicted, so keep it on disk in RocksDB instead of on the heap, unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable:
    """A persisted `table` updated from a stream. All state needed to resume is stored in `out_dir`.

    The batch ID is used as the commit version, so replaying a batch after a restart is idempotent.
    """

    table: UpsertTable

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark, self.out_dir = spark, out_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Each output batch contains the new or updated rows."""
        return stream_df

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the table. The table commit must be the last step."""
        self.table.commit(version, batch_df)

    def quarantine(self, rejects_df: DataFrame, name: str, version: int) -> None:
        """Quarantine a batch's rejected rows, overwriting any from an earlier attempt at that batch."""
        quarantine(rejects_df, self.out_dir, f"{name}/version={version}")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval`, it processes the available data and stops.

        The checkpoint fixes the number of shuffle partitions on the first start, so size it for the full feed.
        """
        checkpoint_dir = f"{self.out_dir}/checkpoint"
        if self.table.versions() and not exists(self.spark, checkpoint_dir):
            raise RuntimeError(
                f"{checkpoint_dir} is gone, so new batches would be taken for repeats; use a new folder"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(self._apply_once)
        )
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_SETTINGS.items()
        }
        with using_settings(self.spark, settings):
            return writer.start()

    def _apply_once(self, batch_df: DataFrame, version: int) -> None:
        if version in self.table.versions():
            # The batch is already committed, but Spark's state store advances only if it is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            with short_lived_scratch(self.spark):
                self.apply(batch_df, version)
