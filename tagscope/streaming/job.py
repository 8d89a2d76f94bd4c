"""Base class and helpers for streaming jobs: file sources, checkpointing, and starting or resuming queries."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagscope.sources.incremental import IncrementalTable, UpsertTable

# Results must be exact for arbitrarily late data, so no job sets a watermark and state grows with the
# number of distinct keys. RocksDB keeps state off-heap and uploads only each batch's changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Clone the session and apply state store defaults for unset options. The original is not modified."""
    session = spark.newSession()
    if spark.sparkContext.master.startswith("local"):
        # Each partition has its own state store and is never coalesced, so the default of 200 overloads one machine.
        session.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    for key, value in {**STATE_STORE_CONF, **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


class StreamJob(ABC):
    """Base class for jobs that stream from input directories and store tables and checkpoints under ``folder``.

    A job can be stopped at any time. Restarting it with the same ``folder`` neither loses nor duplicates data.
    """

    input_schemas: tuple[str, ...]
    input_format = "parquet"
    file_names = "*"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams, one per input directory, and return the output writer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        *input_dirs: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint. Trigger every ``interval`` or, if unset, process available files and stop."""
        session = _create_stream_session(self.spark)
        # Raise maxFileAge: by default, Spark ignores files that arrive a week after they were written.
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": self.file_names,
            "maxFileAge": "36500d",
        }
        if files_per_batch:
            options["maxFilesPerTrigger"] = files_per_batch
        streams = [
            session.readStream.load(input_dir, self.input_format, schema, **options)
            for input_dir, schema in zip(input_dirs, self.input_schemas, strict=True)
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.sink(*streams)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *input_dirs: str, files_per_batch: int | None = None) -> None:
        """Process all currently available files, then stop."""
        self.start(*input_dirs, files_per_batch=files_per_batch).awaitTermination()


def store_batch(table: IncrementalTable, rows: DataFrame, batch_id: int) -> None:
    """Write a stateful query's micro-batch idempotently, so a retry after a restart adds no duplicates."""
    if not table.append(rows, batch_id):
        # The batch is already written, but it must still be evaluated for the query's state to advance.
        rows.write.format("noop").mode("append").save()


def upsert_changes(agg_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Return a writer that upserts the groups updated by each micro-batch into ``table``."""
    return agg_df.writeStream.outputMode("update").foreachBatch(
        partial(store_batch, table)
    )
