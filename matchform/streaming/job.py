"""Base class for streaming jobs, providing store access, checkpointing and trigger selection."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchform.seasons import SEASONS
from matchform.sources.raw import stream_feed
from matchform.sources.scratch import scratch_scope
from matchform.sources.store import Store


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Consumes feeds from ``input_folder`` and writes its output to ``store``."""

    name: ClassVar[str]

    store: Store
    input_folder: str
    _: KW_ONLY
    seasons: Sequence[int] = SEASONS
    files_per_batch: int | None = None

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream and its sink, without setting a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (default: ``availableNow``)."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.store.path("checkpoints", self.name)
        return (
            self.writer()
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def feed(self, name: str) -> DataFrame:
        return stream_feed(
            self.store.spark, self.input_folder, name, self.files_per_batch
        )

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a sink that calls ``process_batch`` on each batch, then deletes its staged data."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.store.spark):
                process_batch(batch_df, batch_id)

        return stream.writeStream.foreachBatch(process_with_cleanup)
