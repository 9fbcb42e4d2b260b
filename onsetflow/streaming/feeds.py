"""Read input tables as streams and run streaming queries that write to output tables."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from onsetflow.functions.times import epoch_seconds
from onsetflow.sources.files import Location, is_folder, size_in_bytes
from onsetflow.sources.inputs import Inputs, read_input, resolve_input
from onsetflow.sources.schemas import SCHEMAS
from onsetflow.sources.scratch import cached
from onsetflow.sources.store import Store, Table

_MAX_ROWS_PER_FILE = 1_000_000
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_MAX_SPLIT_BYTES = 16 << 20
# The JVM does not JIT-compile methods above this size. The limit makes Spark generate smaller ones.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Use RocksDB because Spark's default state store keeps all state on the heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and compaction settings for a streaming job.

    By default, the job processes the available files in about ``batches`` micro-batches and then
    stops. With ``every``, a trigger interval such as "1 minute", it keeps running. Each batch
    reads up to ``max_bytes`` per source, or a single file if that is larger. A table is compacted
    when it has more than ``max_versions`` active versions.
    """

    batches: int = 3
    every: str | None = None
    max_bytes: int = 1 << 30
    max_versions: int = 200


class StreamingJob:
    """The sources, output tables and checkpoint of a streaming job.

    Restarting a job with the same output resumes from its checkpoint, so an output location must
    always be used with the same sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        output: Location | None,
        name: str,
        pace: TriggerConfig,
    ) -> None:
        self.spark = spark
        self.inputs = inputs
        self.pace = pace
        self.store = Store(spark, Store(spark, output).path(name))
        self._tables: list[Table] = []

    def table(
        self, name: str, keys: Sequence[str] = (), time: str | None = None
    ) -> Table:
        """Register and return a table that this job writes to and compacts."""
        self._tables.append(
            Table(self.spark, self.store.path(name), keys, time, sole_writer=True)
        )
        return self._tables[-1]

    def feed(self, table: str) -> DataFrame:
        """Read an input as a stream with its declared schema and no ordering guarantee.

        A streaming DataFrame is used as is, and a folder is monitored for new Parquet files. Any
        other input, such as a single file, is copied into several files and replayed.
        """
        df = read_input(self.spark, self.inputs, table)
        if df.isStreaming:
            return df
        folder = self._watched_folder(table) or self._replay_copy(df, table)
        if self.pace.every:
            return self._files(table, folder)
        # Allow half a batch of headroom so that uneven file sizes do not cause an extra batch.
        batch_bytes = size_in_bytes(self.spark, folder) / (self.pace.batches - 0.5)
        return self._files(table, folder, batch_bytes)

    def run_in_order(
        self,
        table: str,
        arrival: Column,
        transform: Callable[[DataFrame], DataFrame],
        process_batch: Callable[[DataFrame, str], object],
        finalize: Callable[[], object],
    ) -> None:
        """Like :meth:`run` on a transformed input, but call ``finalize`` whenever all rows up to
        some arrival time have been processed.

        A stream or folder is assumed to be in arrival order, so ``finalize`` runs after each batch.
        Any other input is replayed in ``arrival`` time ranges, and it runs after each range.
        """
        df = read_input(self.spark, self.inputs, table)
        if df.isStreaming or (folder := self._watched_folder(table)):

            def process_and_finalize(batch_df: DataFrame, tag: str) -> None:
                process_batch(batch_df, tag)
                finalize()

            stream = df if df.isStreaming else self._files(table, folder)
            self.run(transform(stream), process_and_finalize)
            return

        replay_table = self.store.table(f"replays/{table}")
        _, tag = replay_table.folder.tag_for_copy(df)
        seconds = epoch_seconds(arrival)
        min_seconds, max_seconds = (
            bound or 0 for bound in df.agg(F.min(seconds), F.max(seconds)).first()
        )
        range_index = floor(
            (seconds - min_seconds) / self._per_batch(max_seconds - min_seconds + 1)
        )
        for index in range(self.pace.batches):
            replay_table.append(df.filter(range_index == index), f"{tag}.{index}")
            self.run(
                transform(self._files(table, f"{replay_table.folder.path}/*")),
                process_batch,
            )
            finalize()

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
        cache: bool = True,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``process_batch`` with each micro-batch and a tag that is stable across retries.

        ``cache`` can be disabled if the callback reads its batch only once. ``settings`` provides
        Spark config defaults for the query; values already set on the session take precedence.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if cache else nullcontext():
                process_batch(batch_df, f"batch.{batch_id}")
            for table in self._tables:
                table.compact(self.pace.max_versions)

        interval = self.pace.every
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .option("checkpointLocation", self.store.path("progress"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        session = stream.sparkSession
        defaults = {**_CODEGEN_SETTINGS, **(settings or {})}
        # A streaming query keeps the config it was started with.
        with _limit_split_size(session), _use_default_settings(session, defaults):
            query = writer.start()
        query.awaitTermination()

    def run_aggregation(
        self, aggregated: DataFrame, table: Table, output_mode: str
    ) -> None:
        """Upsert the results of a streaming aggregation backed by Spark's state store.

        A retried batch must be fully consumed for its state to be committed, so it is not skipped
        by tag. Its rows are complete aggregates, so writing them again is idempotent.
        """
        with _use_default_settings(
            self.spark, {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER}
        ):
            self.run(
                aggregated, lambda batch_df, _tag: table.upsert(batch_df), output_mode
            )

    def _watched_folder(self, table: str) -> str | None:
        source = resolve_input(self.spark, self.inputs, table)
        return (
            source
            if isinstance(source, str) and is_folder(self.spark, source)
            else None
        )

    def _files(
        self, table: str, folder: str, batch_bytes: float = math.inf
    ) -> DataFrame:
        limit = max(1, int(min(batch_bytes, self.pace.max_bytes)))
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", limit).parquet(folder)

    def _replay_copy(self, df: DataFrame, table: str) -> str:
        folder = self.store.folder(f"replays/{table}")
        n_rows, tag = folder.tag_for_copy(df)
        rows_per_file = min(self._per_batch(n_rows), _MAX_ROWS_PER_FILE)
        writer = df.write.format("parquet").option("maxRecordsPerFile", rows_per_file)
        return folder.write(writer, tag)

    def _per_batch(self, total: int) -> int:
        return max(1, math.ceil(total / self.pace.batches))


@contextmanager
def _limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, since sorted readings take 20x their size on disk."""
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_KEY, None)
    effective_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if effective_bytes <= _MAX_SPLIT_BYTES:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, _MAX_SPLIT_BYTES)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_value)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
