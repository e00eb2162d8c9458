"""Base class for streaming jobs, covering the output folder, checkpointing and query startup."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airlytics.session import fixed_partitions, session_settings

# Starting a stream temporarily overrides session settings, so streams start one at a time.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables in ``folder``.

    The checkpoint is stored in the same folder, so a new job for that folder resumes where the
    previous one stopped. Spark may replay the last micro-batch after a failure, so every job
    writes its batches idempotently.

    Executors are stateless. All job state is stored in the job's tables, which are partitioned so
    that the cost of a batch scales with the data it changes rather than the size of the history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's filters and projections, which are pushed down to the scan."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggered every ``interval`` (e.g. ``"1 minute"``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        session = stream_df.sparkSession
        settings = {"spark.sql.shuffle.partitions": str(fixed_partitions(session))}
        with _START_LOCK, session_settings(session, settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
