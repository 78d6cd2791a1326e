"""Base class and checkpoint validation for streaming jobs."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotbook import folders
from lotbook.sources.store import Store


class LostCheckpoint(RuntimeError):
    """The stream's checkpoint does not match its tables, so continuing could duplicate or lose rows."""


class StreamJob(ABC):
    """A job that applies each micro-batch to a store under ``path``, where it also keeps its checkpoint.

    Each batch runs in one store transaction, whose commit records the stream ID and batch ID. After a restart, Spark
    replays the unfinished batch with the same ID, and it is skipped if already committed. This gives exactly-once
    semantics and allows other jobs to modify the same tables between batches.
    """

    # Whether reprocessing all rows leaves the result unchanged. Only idempotent jobs can resume with a new checkpoint.
    is_idempotent = True

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Store(spark, path)
        self.checkpoint = f"{self.store.path}/checkpoint"

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(folders.read(self.spark, f"{self.checkpoint}/metadata"))[
            "id"
        ]
        with self.store.step() as commit:
            last_batch_id = commit.last_batches.get(stream_id, -1)
            is_new_checkpoint = (
                bool(commit.last_batches) and stream_id not in commit.last_batches
            )
            if batch_id not in (last_batch_id, last_batch_id + 1) or (
                is_new_checkpoint and not self.is_idempotent
            ):
                raise LostCheckpoint(
                    f"{self.checkpoint} is not the checkpoint with which its tables were written."
                )
            if batch_id != last_batch_id:
                self.apply(batch_df)
                commit.last_batches[stream_id] = batch_id

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. Without one, process available data and stop."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).foreachBatch(self.take_in)
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        self.start(stream_df).awaitTermination()
        return self.read()
