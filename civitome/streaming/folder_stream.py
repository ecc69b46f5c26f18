"""Base classes for file streams with a landing directory, a checkpoint and an output table."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from civitome.plans.scratch import new_folder
from civitome.plans.settings import session_settings
from civitome.schemas import TABLES, to_ddl, to_string_ddl
from civitome.sources.delimited import Dialect
from civitome.sources.versioned import VersionedTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# For state with a few hundred keys: use few partitions, since each costs a commit per batch and does little work.
SMALL_STATE_CONF = {_SHUFFLE_PARTITIONS_SETTING: "4"}

# For state that grows with the data: store it off-heap in RocksDB, checkpoint only each batch's changes,
# and disable row count tracking, which requires a read before every write.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class FolderStream(ABC):
    """Incrementally updates a table under ``output_dir`` from the files that arrive in ``landing_dir``.

    The checkpoint is stored next to the table, so a new stream on the same directories resumes where
    the previous one stopped, with exactly-once semantics. Omitted directories are created in the
    session's shared scratch directory.

    ``state_partitions`` is the number of state store partitions; streams with growing state default to the
    session's shuffle partitions. Spark fixes this number on a stream's first run, so size it for future growth.
    """

    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str | None = None,
        output_dir: str | None = None,
        files_per_batch: int = 10_000,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.landing_dir = str(landing_dir or new_folder(spark, "landing"))
        self.output_dir = str(output_dir or new_folder(spark, "stream"))
        self._files_per_batch = files_per_batch
        self._table_dir = f"{self.output_dir}/table"
        self._settings = {
            **self.settings,
            **(
                {_SHUFFLE_PARTITIONS_SETTING: str(state_partitions)}
                if state_partitions
                else {}
            ),
        }

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute"); if omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer()
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the overrides are only needed for this call.
        with session_settings(self.spark, self._settings):
            return writer.start()

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the streaming query from source to sink."""

    def _parquet_source(self, table_name: str) -> DataFrame:
        return self._reader(to_ddl(TABLES[table_name])).parquet(self.landing_dir)

    def _delimited_source(
        self, dialect: Dialect, column_names: Iterable[str]
    ) -> DataFrame:
        return (
            self._reader(to_string_ddl(column_names))
            .options(**dialect.options)
            .csv(self.landing_dir, header=True)
        )

    def _reader(self, schema: str) -> DataStreamReader:
        # By default, Spark skips files that are more than a week older than the newest file it has seen.
        options = {"maxFilesPerTrigger": self._files_per_batch, "maxFileAge": "36500d"}
        return self.spark.readStream.schema(schema).options(**options)


class SummaryStream(FolderStream):
    """A streaming aggregation whose result is small enough to overwrite in full after each micro-batch.

    Writes are idempotent: a replayed batch writes the same totals, so the table is correct after any restart.
    """

    settings = SMALL_STATE_CONF

    def read(self) -> DataFrame:
        return VersionedTable(self.spark, self._table_dir).read()

    @abstractmethod
    def _summary(self) -> DataFrame:
        """Build the streaming aggregation."""

    def _writer(self) -> DataStreamWriter:
        table = VersionedTable(self.spark, self._table_dir)
        return (
            self._summary()
            .writeStream.outputMode("complete")
            .foreachBatch(lambda batch_df, _: table.write(batch_df))
        )
