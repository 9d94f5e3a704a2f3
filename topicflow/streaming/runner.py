"""Run a job's delivery step on a table or a checkpointed stream.

A job is split in two:

- ``prepare``: DataFrame -> DataFrame, the same expressions for batch and stream
  (decode, filter, de-duplicate).
- ``deliver(batch_df, batch_id)``: writes one micro-batch to the job's sinks.

On a stream, ``deliver`` runs through ``foreachBatch`` with a checkpoint, so progress is
recorded after every micro-batch and a restarted query resumes from the last recorded
batch; a batch that was written but not recorded is replayed with the same id and the
same rows, which replay-safe sinks absorb. On a table, ``deliver`` runs once with batch
id 0, so batch and stream runs produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

Deliver = Callable[[DataFrame, int], None]


def fan_out(*writers: Callable[[DataFrame, int], None]) -> Deliver:
    """Deliver one micro-batch to several sinks, computing it once.

    The batch is persisted, written by each writer in order, then released, so every
    sink sees the same rows (and the same random values, if any). Writers run in order;
    a failure between two writers replays the whole batch on restart.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for write in writers:
                write(batch, batch_id)
        finally:
            batch.unpersist()

    return deliver


def run(prepared: DataFrame, deliver: Deliver, checkpoint: str | None = None, query_name: str | None = None,
        trigger: dict | None = None, wait: bool = True):
    """Run ``deliver`` over ``prepared``.

    For a streaming DataFrame this starts a ``foreachBatch`` query on ``checkpoint``
    (required) with the given trigger (default: process what is available, then stop)
    and, with ``wait``, blocks until it ends, re-raising a failure. For a batch
    DataFrame ``deliver`` is called once with batch id 0. Returns the query, or None.
    """
    if not prepared.isStreaming:
        deliver(prepared, 0)
        return None
    if not checkpoint:
        raise ValueError("a streaming run needs a checkpoint location")
    writer = prepared.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_until(prepared: DataFrame, deliver: Deliver, checkpoint: str, done: Callable[[DataFrame], bool],
              trigger: dict | None = None, poll_seconds: float = 0.5):
    """Run a stream until a delivered micro-batch satisfies ``done``, then stop it.

    For sources with a natural end that the stream itself does not know about, such as a
    generated sequence: ``done(batch)`` is checked after each batch is delivered (a
    small Spark job, e.g. "holds the last sequence number"). The checkpoint records
    progress, so a stopped query can be resumed.
    """
    import threading

    finished = threading.Event()

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        deliver(batch, batch_id)
        if done(batch):
            finished.set()

    writer = prepared.writeStream.foreachBatch(wrapped).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()
    while query.isActive and not finished.is_set():
        query.awaitTermination(poll_seconds)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
