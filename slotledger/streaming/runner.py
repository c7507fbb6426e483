"""Run streaming jobs that write to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from slotledger.operators.skew import get_shuffle_partitions
from slotledger.sources import schemas
from slotledger.sources.files import HadoopPath, scratch_path, short_lived_scratch
from slotledger.sources.warehouse import Transaction, Warehouse

NUM_DELIVERIES = 3

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Each partition opens and commits its own state store; less input doesn't justify the overhead.
_BYTES_PER_PARTITION = 16 * 2**20

_stream_start_lock = Lock()


@dataclass(frozen=True)
class Stream:
    """A streaming job over one feed.

    Attributes:
        name: Identifies the stream's checkpoint and progress marker in the warehouse.
        store: Writes the output of one micro-batch in a single transaction.
        transform: Optional stateful transformation that emits the rows updated by each batch.
        columns: Feed columns the stream uses. Defaults to all.
        has_small_state: Whether the state can stay on-heap because it doesn't grow with row count.
    """

    name: str
    feed: str
    store: Callable[[Transaction, DataFrame], object]
    transform: Callable[[DataFrame], DataFrame] = lambda df: df
    columns: Sequence[str] = ("*",)
    has_small_state: bool = False

    def start(
        self,
        input_dir: str,
        warehouse: Warehouse,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query over the unprocessed Parquet files under ``input_dir``.

        Args:
            every: Trigger interval, such as ``"5 minutes"``, for a long-running query. If
                omitted, the query processes the available data and stops.
            partitions: Overrides the session's shuffle partition count. The first run
                permanently fixes the number of state partitions.
        """
        spark = warehouse.spark
        settings = (
            {} if self.has_small_state else _get_state_store_conf(spark, bool(every))
        )
        if partitions:
            settings["spark.sql.shuffle.partitions"] = partitions
        source_df = spark.readStream.schema(schemas.BY_TABLE[self.feed]).parquet(
            input_dir, recursiveFileLookup=True
        )
        writer = (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.commit(warehouse, batch_df, batch_id)
            )
            .option("checkpointLocation", f"{warehouse.root}/_streams/{self.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with _temporary_session_conf(spark, settings):
            return writer.start()

    def commit(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch atomically with its batch ID so that retries are idempotent."""
        progress_key = f"streams.{self.name}"
        with short_lived_scratch(warehouse.spark), warehouse.transaction() as tables:
            last_batch_id = tables.marks.get(progress_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {self.name} is behind its stored tables"
                )
            if batch_id == last_batch_id:
                # Spark's state store must still advance, which requires consuming the batch.
                batch_df.write.format("noop").mode("append").save()
                return
            self.store(tables, batch_df)
            tables.marks[progress_key] = batch_id

    def replay(
        self,
        df: DataFrame,
        warehouse: Warehouse,
        split_by: Sequence[str],
        num_deliveries: int = NUM_DELIVERIES,
    ) -> None:
        """Replay a stored feed through the stream, restarting the query for each delivery.

        Rows with the same ``split_by`` values arrive together. Deliveries ignore event time,
        which simulates worst-case late and out-of-order data.
        """
        spark = warehouse.spark
        replay_dir = scratch_path(spark, "replay")
        partition_col = pmod(xxhash64(*split_by), num_deliveries).alias("part")
        df.select(*self.columns, partition_col).write.partitionBy("part").parquet(
            f"{replay_dir}/parts"
        )
        estimated_partitions = (
            HadoopPath(spark, replay_dir).size() // _BYTES_PER_PARTITION
        )
        cores = spark.sparkContext.defaultParallelism
        partitions = min(
            get_shuffle_partitions(spark), max(estimated_partitions, cores)
        )
        HadoopPath(spark, f"{replay_dir}/inbox").make_folder()
        for delivery in range(num_deliveries):
            staged_dir = HadoopPath(spark, f"{replay_dir}/parts/part={delivery}")
            if not staged_dir.exists():
                df.filter(lit(False)).write.parquet(staged_dir.path)
            staged_dir.move_to(HadoopPath(spark, f"{replay_dir}/inbox/{delivery}"))
            self.start(
                f"{replay_dir}/inbox", warehouse, partitions=partitions
            ).awaitTermination()


def _get_state_store_conf(
    spark: SparkSession, is_long_running: bool
) -> dict[str, object]:
    """Return RocksDB state store defaults for any keys not already set on the session.

    Late data is never dropped, so state never expires; RocksDB keeps it off-heap. Changelog
    checkpointing makes small batches cheap to commit, but the log must be replayed on restart.
    An ``availableNow`` query checkpoints snapshots instead, and unloads its stores on commit to
    free executor memory.
    """
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.unloadOnCommit": not is_long_running,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": is_long_running,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
    }
    with _stream_start_lock:
        return {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override the session config while a starting query copies it, then restore it."""
    with _stream_start_lock:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
