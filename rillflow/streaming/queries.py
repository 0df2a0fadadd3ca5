"""Query control for streaming jobs.

Every query gets its own checkpoint folder; restarting with the same folder
resumes from the committed offsets and keeps aggregate state, so no message is
lost or counted twice. ``trigger`` takes a processing-time interval (``"30
seconds"``) for runs that catch up with their source and stop, ``KeepRunning``
of an interval for runs that go on until their queries are stopped, or ``None``
for a finite run that processes everything available now and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


#: The most rows that Spark's console sink accepts, so that a micro-batch is printed whole.
PRINTED_ROWS = 2**31 - 17


class KeepRunning(str):
    """A trigger interval on which a job runs as a service.

    The job returns once its queries are stopped, for example by calling
    ``stop()`` on those in ``spark.streams.active``, or raises when one fails.
    """


def _writer(df: DataFrame, mode: str, checkpoint: str, trigger: str | None, name: str | None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=str(trigger))


def start_with_handler(df: DataFrame, handler, mode: str, checkpoint: str,
                       trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query whose micro-batches go to ``handler(batch_df, batch_id)``."""
    return _writer(df, mode, checkpoint, trigger, name).foreachBatch(handler).start()


def stream_complete(agg: DataFrame, handler, checkpoint: str, trigger: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Emit the whole aggregate at every trigger (cumulative state)."""
    return start_with_handler(agg, handler, "complete", checkpoint, trigger, name)


def stream_update(agg: DataFrame, handler, checkpoint: str, trigger: str | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Emit only the groups changed by each trigger."""
    return start_with_handler(agg, handler, "update", checkpoint, trigger, name)


def stream_append(rows: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                  name: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append new rows to a file table; the file sink's log makes each
    micro-batch land exactly once across restarts."""
    writer = _writer(rows, "append", checkpoint, trigger, name)
    return writer.format(fmt).option("path", path).start()


def console(df: DataFrame, mode: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Print every row of each micro-batch (for watching a job by eye)."""
    return _writer(df, mode, checkpoint, trigger, None).format("console").option(
        "truncate", False).option("numRows", PRINTED_ROWS).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a finite query; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def drain(query: StreamingQuery) -> StreamingQuery:
    """Process everything available now on a continuous query, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> StreamingQuery:
    """Let a running query complete ``batches`` micro-batches that took input,
    then stop it (its checkpoint keeps the position for a later restart)."""
    import time

    deadline, done = time.monotonic() + timeout_s, set()
    try:
        while time.monotonic() < deadline and query.isActive:
            done |= {p["batchId"] for p in query.recentProgress if p.get("numInputRows")}
            if len(done) >= batches:
                break
            time.sleep(0.2)
        else:
            if query.isActive:
                raise TimeoutError(f"fewer than {batches} micro-batches in {timeout_s:.0f} seconds")
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def finish(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    """End a job's run: wait for a query that ends by itself (``trigger=None``) or
    is stopped by someone (``KeepRunning``), or let it catch up with its source and stop it."""
    return run_to_end(query) if trigger is None or isinstance(trigger, KeepRunning) else drain(query)


def await_all(queries: list[StreamingQuery], trigger: str | None = None) -> None:
    """End the run of several queries that belong together.

    Waits until all have taken everything available or, with ``KeepRunning``, until they are stopped. If one fails, also one that
    failed before this call, its error is raised. Whatever happens, none is left running.
    """
    try:
        while (active := [query for query in queries if query.isActive]) and not any(query.exception() for query in queries):
            if trigger is not None and not isinstance(trigger, KeepRunning):
                for query in queries:
                    query.processAllAvailable()
                break
            active[0].awaitTermination(0.2)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
