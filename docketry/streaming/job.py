"""Base classes for streaming jobs, providing checkpointing and replay of stored data."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketry.runtime import session_settings, task_count
from docketry.sources.storage import StorageFolder
from docketry.sources.tables import SOURCE_COLUMNS

REPLAY_WAVES = 3

# State keyed by decision outgrows the heap, so use RocksDB with changelog checkpointing.
DECISION_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# State keyed by day or month stays small, and each extra partition adds a file to commit.
PERIOD_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_start_lock = Lock()


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint and output tables in one folder."""

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = StorageFolder(spark, location)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, process available data and stop."""
        return self._start(self.transform(stream_df), trigger)

    def replay(self, stream_df: DataFrame, waves: Iterable[object]) -> DataFrame:
        """Run the query to completion once per wave. Advancing ``waves`` releases more input."""
        transformed_df = self.transform(stream_df)
        # By default, a file source launches one listing task per file in a micro-batch.
        with session_settings(
            self.spark, {_LISTING_PARALLELISM_KEY: str(task_count(self.spark))}
        ):
            for _ in waves:
                self._start(transformed_df, {}).awaitTermination()
        return self.result()

    def _start(
        self, transformed_df: DataFrame, trigger: Mapping[str, bool | str]
    ) -> StreamingQuery:
        writer = (
            transformed_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder / "progress")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.store)
        )
        shuffle_conf = {"spark.sql.shuffle.partitions": str(task_count(self.spark))}
        # A query copies the session config at startup, so the overrides can be temporary.
        with _start_lock, session_settings(
            self.spark, {**shuffle_conf, **self.settings}
        ):
            return writer.start()


class RecordStreamJob(StreamJob):
    """A streaming job that consumes raw decision records."""

    # Columns required for a backfill.
    raw_columns: Sequence[str] = (*SOURCE_COLUMNS, "_ingested_at")

    def backfill(self, raw_df: DataFrame) -> DataFrame:
        """Replay a raw table through the job in hash-partitioned waves, ignoring time order."""
        wave_col = F.pmod(F.xxhash64(*self.raw_columns), F.lit(REPLAY_WAVES)).alias(
            "wave"
        )
        raw_df.select(*self.raw_columns, wave_col).write.parquet(
            self.folder / "held", partitionBy="wave"
        )
        stream_df = self.spark.readStream.schema(raw_df.schema).parquet(
            self.folder / "inbox/*"
        )
        waves = [[path] for path in self.folder.find("held/wave=*")]
        return self.replay(stream_df, release_waves(self.folder, waves, "inbox"))


def release_waves(
    folder: StorageFolder, waves: Iterable[Sequence[str]], input_dir: str
) -> Iterator[None]:
    """Move one wave of staged folders to ``input_dir`` per step, so no partial files appear."""
    for paths in waves:
        for path in paths:
            folder.move(
                path, f"{input_dir}/{path.rpartition('/')[2].replace('=', '-')}"
            )
        yield
