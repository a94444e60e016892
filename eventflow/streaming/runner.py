"""Starting streaming queries and reading their results back."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None) -> None:
    """Run ``writer`` with its checkpoint until it stops; errors of the query are raised here.

    It processes what has landed and stops (a finite replay, or a scheduled run), or with
    ``processing_time`` starts a batch at that interval until the query is stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        query = writer.trigger(processingTime=processing_time).start()
    else:
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, then stop."""
    run(writer, checkpoint)
