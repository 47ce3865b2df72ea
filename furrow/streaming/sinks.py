"""Checkpointed sinks that process all available input and restart without loss or duplicates."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from furrow.sources.outputs import Outputs


def append_to_table(stream: DataFrame, outputs: Outputs, name: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the table."""
    path = outputs.data(name)
    _run_available_now(
        stream.writeStream.format("parquet").option("path", path), outputs, name
    )
    return outputs.spark.read.schema(stream.schema).parquet(path)


def merge_batches(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    merge: Callable[[DataFrame, int], None],
) -> None:
    """Call ``merge`` on each micro-batch of new or updated rows.

    ``merge`` must be idempotent because a batch may be replayed.
    """
    _run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(merge), outputs, name
    )


def _run_available_now(writer: DataStreamWriter, outputs: Outputs, name: str) -> None:
    checkpointed = writer.option("checkpointLocation", outputs.progress(name))
    checkpointed.trigger(availableNow=True).start().awaitTermination()
