"""Apply streaming micro-batches to published tables with exactly-once semantics.

Rows can arrive arbitrarily late, so no watermark could safely evict state from Spark's state store. These
jobs keep their state in the published tables instead, and each batch writes only the data it changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthbook.sources.published import TableSet
from hearthbook.sources.schemas import schema_ddl
from hearthbook.sources.scratch import scratch_scope

BatchUpdateFn = Callable[[TableSet, DataFrame], None]

_MAX_FILE_AGE = "365000d"


def read_file_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream, using the source table's declared schema.

    By default Spark ignores files more than a week older than the newest one, which would skip a backlog
    moved into the directory. That limit is effectively disabled here. The trade-off is that the stream
    tracks every file name, at about 200 bytes each.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return (
        spark.readStream.schema(schema_ddl(table_name))
        .options(**options)
        .parquet(input_dir)
    )


def start_batch_updates(
    stream: DataFrame,
    target: str,
    update_fn: BatchUpdateFn,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``update_fn`` with the tables at ``target`` and each batch, then publishes the changes.

    ``interval`` is the processing-time trigger interval, such as "30 seconds". If it is omitted, the query
    processes all available data and stops.

    The batch ID is published atomically with the batch's changes, which makes replays idempotent. When Spark
    replays a batch after a restart, either none of it was published, or all of it was and it is skipped.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        tables = TableSet(batch.sparkSession, target)
        last_batch_id = tables.notes.get("last_batch", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"the checkpoint at {target} offers batch {batch_id}, but its tables end with {last_batch_id}"
            )
        if batch_id > last_batch_id:
            with scratch_scope():
                update_fn(tables, batch)
            tables.notes["last_batch"] = batch_id
            tables.publish()

    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", f"{target}/_checkpoint"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
