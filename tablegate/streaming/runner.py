"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablegate.functions.sql import is_true
from tablegate.operators.relational import spread
from tablegate.session import runtime_defaults
from tablegate.sources.filesystem import Location
from tablegate.sources.scratch import scratch_scope
from tablegate.sources.store import Store

# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES_SETTING = "spark.tablegate.stream.batchBytes"
DEFAULT_BATCH_BYTES = 16 << 30


def read_inbox_stream(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Stream the rows of Parquet files as they arrive in a folder."""
    # By default Spark ignores files more than a week older than the newest one seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes(spark)).parquet(folder)


def batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    in_steps: bool = False,
) -> StreamingQuery:
    """Start processing micro-batches, resuming from the checkpoint for ``name``.

    The stream polls at ``trigger_interval``, such as ``"1 minute"``. Without one it processes the
    available input and stops. Spark retries an interrupted micro-batch, so the batch id is
    committed in the same transaction as its outputs, and already committed batches are skipped.
    With ``in_steps``, ``handler`` commits incrementally and must be idempotent.
    """
    progress_key = f"stream:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note(progress_key, -1) and not in_steps:
            # Stateful operators must still consume the rows to rebuild their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), nullcontext() if in_steps else store.transaction():
            handler(batch_df)
            store.set_note(progress_key, batch_id)
        store.tidy()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A streaming query keeps the session settings that it was started with.
    with runtime_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/_progress/{name}")
            .trigger(**trigger)
            .start()
        )


def replay(
    df: DataFrame,
    first_batch_filter: str,
    store: Store,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Backfill a streaming job from a stored table, through an inbox folder in the job's store.

    The rows are written as two batches of files, starting with those matching
    ``first_batch_filter``. The job stops after the first batch and restarts from its checkpoint for
    the second. Each batch is written atomically and only once, so replaying is idempotent.
    """
    inbox = Location(store.spark, f"{store.root}/inbox")
    for index, condition in enumerate(
        [is_true(first_batch_filter), f"NOT {is_true(first_batch_filter)}"]
    ):
        batch_folder = inbox / f"wave-{index}"
        if not batch_folder.exists():
            staging_folder = inbox / f"draft-{uuid4().hex}"
            spread(df.where(condition)).write.parquet(str(staging_folder))
            staging_folder.move_to(batch_folder)
        start_query(
            read_inbox_stream(store.spark, f"{inbox}/wave-*", df.schema)
        ).awaitTermination()
