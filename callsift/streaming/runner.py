"""Helpers for reading incoming files as a stream and running a job on each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsift.sources.feeds import CSV_OPTIONS
from callsift.sources.scratch import scratch_scope
from callsift.sources.tables import INPUT_TABLES, build_file_stream_reader
from callsift.sources.warehouse import Warehouse


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in ``input_dir``, using the declared schema of the input table."""
    reader = build_file_stream_reader(
        spark, file_format, INPUT_TABLES[table_name], files_per_batch
    )
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS, enforceSchema=False)
    return reader.load(input_dir)


def start(
    stream_df: DataFrame,
    name: str,
    batch_handler: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with the DataFrame and name of each micro-batch.

    The query triggers at the interval ``every``, such as '1 minute'. Without one, it processes the available
    data and stops. On restart, Spark replays the unfinished batch with the same rows and name, so a handler
    that overwrites its output for that name gets exactly-once semantics. The checkpoint is stored in the
    warehouse because neither is valid without the other.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch_df, f"{name}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", warehouse.checkpoint(name)).start()


def start_polling(
    name: str,
    poll: Callable[[], object],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``poll`` on each trigger, or once if ``every`` is not set. The callback must track its own progress."""
    ticks = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(ticks, f"{name}_ticks", lambda *_: poll(), warehouse, every)
