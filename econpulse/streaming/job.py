"""A streaming query and the output table it maintains."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """Passes each micro-batch of `rows` to `on_batch`, with a label that is stable across replays."""

    rows: DataFrame
    on_batch: Callable[[DataFrame, str], object]
    result: Callable[[], DataFrame]
    job_folder: str
    output_mode: str = "append"

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, polling for new files at the given interval until stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the output table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.on_batch(batch, f"batch-{batch_id:09d}")

        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.job_folder}/checkpoint")
            .foreachBatch(process_batch)
        )
