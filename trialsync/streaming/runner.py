"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trialsync.storage.workspace import scratch_space

BatchHandler = Callable[[DataFrame, int], object]


def run_available_now(writer: DataStreamWriter, output: str) -> None:
    """Process all available input, resuming from the checkpoint in ``output``."""
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def run_foreach_batch(
    stream: DataFrame, output: str, handler: BatchHandler, mode: str = "append"
) -> None:
    """Call ``handler`` with each micro-batch and its ID. A restart may replay the last batch.

    Staged tables are cleaned up after each batch, so the stream's scratch space does not grow.
    """

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_space():
            handler(batch, batch_id)

    run_available_now(
        stream.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup), output
    )


def run_complete_mode(
    aggregates: DataFrame, output: str, handler: BatchHandler
) -> None:
    """Call ``handler`` with the full result of a small streaming aggregation after each batch."""
    run_foreach_batch(aggregates, output, handler, "complete")
