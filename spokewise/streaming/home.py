"""Storage for a streaming query's tables, checkpoint and state."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spokewise.sources.stored_table import Load, VersionedTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamStorage:
    """The storage directory of a single streaming query.

    The tables track which batch IDs they have committed, and those IDs come from the checkpoint.
    Tables and checkpoint therefore share a directory and must be kept, moved or deleted together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def table(
        self, name: str = "table", partition_by: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self._spark, f"{self.path}/{name}", partition_by)

    def inbox(self, name: str) -> str:
        return f"{self.path}/inbox/{name}"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.option(
            "checkpointLocation", f"{self.path}/progress"
        )

    def for_each_load(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, Load], None]
    ) -> DataStreamWriter:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its ``Load``.

        A batch retried after a restart keeps its batch ID, so tables can skip duplicate writes.
        """
        writer = self.writer(stream_df).outputMode("update")
        return writer.foreachBatch(
            lambda df, batch_id: process_batch(df, Load("batches", (batch_id,)))
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for new streams, unless a provider is already configured.

    Spark's default state store holds all state on the executor heap.
    """
    if spark.conf.get(_STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)
