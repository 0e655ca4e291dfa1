"""Run streaming queries that write to warehouse tables with exactly-once semantics.

Spark replays the last batch on restart. Each table records its latest committed batch ID and ignores
writes for batches that are already committed. A batch that writes several tables writes the ones that
it also reads last, so the earlier steps of a replay see the same input as on the first attempt.
"""

from collections.abc import Callable
from contextlib import ExitStack
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources.tables import Table
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import Folder

OnBatch = Callable[[DataFrame, int], None]

# Keep state on disk and checkpoint only each batch's changes. Existing session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = Lock()


class Stream(NamedTuple):
    """A stream of new or updated ``rows``, passed to ``on_batch`` with the batch ID and checkpointed under ``name``."""

    name: str
    rows: DataFrame
    on_batch: OnBatch


class StreamRelay:
    """Passes one stream's batch output to another stream exactly once.

    The upstream query can then use any batch operator, such as a salted join or a pre-aggregation, while the
    downstream query keeps state. Like Spark checkpoints, this requires storage with atomic directory renames.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self._folder = Folder(
            warehouse.spark, warehouse.stream_checkpoint(f"{name}_relay")
        )
        self._schema = schema

    def lacks_batch(self, batch_id: int) -> bool:
        """Return whether the batch is still unpublished. A batch replayed on restart may already be published."""
        return not self._folder.has(f"batch-{batch_id}")

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch idempotently."""
        if self.lacks_batch(batch_id):
            temp_dir = f"draft-{uuid4().hex}"
            df.write.parquet((self._folder / temp_dir).path)
            self._folder.publish(temp_dir, f"batch-{batch_id}")

    def rows(self) -> DataFrame:
        """Return all published batches as a streaming DataFrame."""
        return self._folder.spark.readStream.schema(self._schema).parquet(
            (self._folder / "batch-*").path
        )


def run_streams(
    warehouse: Warehouse, *streams: Stream, every: str | None = None
) -> None:
    """Run the streams sequentially over available data or, if ``every`` is set, concurrently until one terminates."""
    for stream_group in [streams] if every else zip(streams):
        with ExitStack() as stack:
            queries = []
            for stream in stream_group:
                queries.append(_start_query(warehouse, stream, every))
                stack.callback(queries[-1].stop)
            while not any(query.awaitTermination(1) for query in queries):
                pass


def make_idempotent_writer(table: Table, write_batch: OnBatch) -> OnBatch:
    """Return a ``foreachBatch`` callback that calls ``write_batch`` unless ``table`` already contains the batch."""

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if table.lacks_batch(batch_id):
            write_batch(df, batch_id)
        else:
            # Spark commits a batch's state only when the batch is consumed, so force evaluation.
            df.write.format("noop").mode("overwrite").save()

    return on_batch


def make_upsert_writer(table: Table, key: str) -> OnBatch:
    """Return a ``foreachBatch`` callback that upserts the rows updated by a stateful operator."""
    return make_idempotent_writer(
        table,
        lambda updates_df, batch_id: table.upsert(updates_df, key, batch=batch_id),
    )


def _start_query(
    warehouse: Warehouse, stream: Stream, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.rows.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(stream.on_batch)
    )
    conf = stream.rows.sparkSession.conf
    # A query copies the session config at startup, so the original config can be restored afterwards.
    with _START_LOCK, ExitStack() as stack:
        for key, value in STATE_SETTINGS.items():
            if conf.get(key, None) is None:
                conf.set(key, value)
                stack.callback(conf.unset, key)
        return writer.start(checkpointLocation=warehouse.stream_checkpoint(stream.name))
