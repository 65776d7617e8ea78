"""Replay stored tables as file streams to backfill or test a streaming job."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from spokewise.operators.arrival import split_by_arrival_time
from spokewise.sources.folder import HadoopFolder


class Replay:
    """Split a table into batches by arrival time and expose them as the file source ``stream``.

    The files in ``inbox_dir`` record what has been delivered. A later replay into that directory
    delivers only rows with a later arrival time, so it resumes where the previous run stopped, even
    if the table has grown. It raises ``ValueError`` if the number of older rows has changed.
    """

    def __init__(
        self, table: DataFrame, arrival_col: str, inbox_dir: str, num_batches: int = 3
    ):
        spark = table.sparkSession
        self._inbox = HadoopFolder(spark, inbox_dir)
        names = self._inbox.names_in(".") if self._inbox.exists(".") else []
        self._delivered = sum(name.startswith("delivery-") for name in names)
        pending_df = self._undelivered(table, arrival_col) if self._delivered else table
        is_done = self._delivered and pending_df.isEmpty()
        self._waiting = (
            []
            if is_done
            else split_by_arrival_time(pending_df, arrival_col, num_batches)
        )
        self.stream = spark.readStream.schema(table.schema).parquet(
            self._inbox / "delivery-*"
        )

    def is_waiting(self) -> bool:
        """Return whether any batches are pending."""
        return bool(self._waiting)

    def deliver_next(self) -> None:
        """Write the oldest pending batch, if any, to the stream's source directory."""
        if self._waiting:
            staging_dir = f"staging-{uuid4().hex}"
            self._waiting.pop(0).write.parquet(self._inbox / staging_dir)
            self._inbox.rename(staging_dir, f"delivery-{self._delivered}")
            self._delivered += 1

    def _undelivered(self, table: DataFrame, arrival_col: str) -> DataFrame:
        arrival_micros = unix_micros(arrival_col)
        delivered_df = table.sparkSession.read.schema(table.schema).parquet(
            self._inbox / "delivery-*"
        )
        delivered_count, max_micros = delivered_df.agg(
            count("*"), F.max(arrival_micros)
        ).first()
        if not delivered_count:
            return table
        is_new = arrival_micros.isNotNull() & (
            max_micros is None or arrival_micros > max_micros
        )
        if table.filter(~is_new).count() != delivered_count:
            raise ValueError(
                f"the rows that were replayed into {self._inbox.path} have changed"
            )
        return table.filter(is_new)


def run_replays(writer: DataStreamWriter, *replays: Replay) -> None:
    """Run a streaming query over all replay batches, restarting from its checkpoint for each.

    The query runs at least once, in case a previous run delivered a batch but did not process it.
    """
    while True:
        for replay in replays:
            replay.deliver_next()
        writer.trigger(availableNow=True).start().awaitTermination()
        if not any(replay.is_waiting() for replay in replays):
            return
