"""Run streaming queries with the available-now trigger, committing each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollbook.plans.layers import collect_processing_dates, on_days
from rollbook.plans.loads.progress import get_days_by_gate_status, check_days_not_held
from rollbook.sources.lakehouse import Lakehouse, StagedTable


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all input not yet recorded in the checkpoint, blocking until the query finishes."""
    _start_query(writer, checkpoint_dir).awaitTermination()


def publish_batches(
    stream_df: DataFrame,
    lake: Lakehouse,
    checkpoint_dir: str,
    stage_batch: Callable[[DataFrame], Sequence[StagedTable]],
    state_partitions: int | None = None,
) -> None:
    """Run ``stage_batch`` on each available micro-batch and publish the staged tables together with the batch ID.

    Spark replays a batch if it stopped before committing it to the checkpoint. The published batch ID makes replays
    idempotent. It is tracked per query ID, because a new checkpoint gets a new query ID and restarts batch numbering.

    A stateful query keeps one state store per shuffle partition. Set ``state_partitions`` low if the state is small;
    otherwise a session sized for large tables writes thousands of empty state stores for every batch.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = "stream/" + lake.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if batch_id > lake.progress.get(progress_key, {"batch_id": -1})["batch_id"]:
            lake.publish(
                *stage_batch(batch_df), progress={progress_key: {"batch_id": batch_id}}
            )
        else:
            # A stateful query commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    # A query copies the session configuration at startup, so the override is only needed until then.
    with (
        _override_shuffle_partitions(lake.spark, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        query = _start_query(
            stream_df.writeStream.outputMode("update").foreachBatch(apply_batch),
            checkpoint_dir,
        )
    query.awaitTermination()


def check_batch_not_held(lake: Lakehouse, batch_df: DataFrame) -> None:
    """Raise ``QualityGateError`` if the batch has a date held by the quality gate. Skips the scan if none are held."""
    if held_days := get_days_by_gate_status(lake):
        check_days_not_held(
            lake, collect_processing_dates(batch_df.where(on_days(held_days)))
        )


def _start_query(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int
) -> Iterator[None]:
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, partitions)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
