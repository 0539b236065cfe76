"""Exactly-once commits of streaming micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardbook.sources.database import Database, Draft
from wardbook.workspace import materialized


def start_streaming_job(
    stream: DataFrame,
    database: Database,
    job_name: str,
    initialize: Callable[[Draft], None],
    process_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a job that calls ``initialize`` on its first run and ``process_batch`` per micro-batch.

    The output of ``process_batch`` is committed atomically with the batch id. If Spark replays the
    last batch after a restart, the stored id shows whether it was already committed. The job polls
    every ``trigger_interval``, such as ``"1 minute"``; by default it processes all available input
    and stops.

    Spark does no pruning inside a micro-batch, so ``stream`` should contain only what
    ``process_batch`` needs.
    """
    batch_id_key = f"{job_name}_delivery"
    with database.next_release() as draft:
        if batch_id_key not in draft.notes:
            initialize(draft)
            draft.notes[batch_id_key] = -1

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with database.next_release() as draft:
            if output_mode != "append":
                # Evaluate an aggregation exactly once to save its state, even for a skipped batch.
                batch_df = materialized(batch_df, database.spark)
            if batch_id > draft.notes[batch_id_key]:
                process_batch(draft, batch_df)
                draft.notes[batch_id_key] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.queryName(f"{database.name}.{job_name}")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{database.folder}/_streams/{job_name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
