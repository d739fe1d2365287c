"""Running streaming queries: micro-batches, drains and timed runs.

Time is processing time: the 5-second cadence decides when batches run,
never what they contain.  A timed run stops after a number of seconds and
then publishes what had arrived with one closing ``availableNow`` pass on the
same checkpoint, so nothing that arrived is dropped and nothing is repeated.
The caller's Spark session is never stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Micro-batch cadence of the ingest job.
BATCH_INTERVAL = "5 seconds"

WritersFactory = Callable[[], list[DataStreamWriter]]

# State partitions of aggregates whose state is a few rows per label, zone or window.
SMALL_STATE_PARTITIONS = 8


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start stateful queries inside this block with ``n`` state partitions.

    A stateful query fixes its number of state partitions (the session's
    shuffle partitions) in its checkpoint when it first starts; restarts keep
    it.  Aggregates with a few rows of state need few partitions, not the
    session's default, which would cost one state-store task each per batch.
    The session setting is restored on exit.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def micro_batch(writer: DataStreamWriter, interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Start ``writer`` with a processing-time trigger (a batch every ``interval``)."""
    return writer.trigger(processingTime=interval).start()


def drain(writer: DataStreamWriter, spark: SparkSession | None = None, partitions: int | None = None) -> StreamingQuery:
    """Process everything available now, then stop; raises if the query failed.

    With ``spark`` and ``partitions``, a new stateful query starts with that
    many state partitions (see :func:`state_partitions`).
    """
    if spark is None:
        query = writer.trigger(availableNow=True).start()
    else:
        with state_partitions(spark, partitions):
            query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def drain_all(writers: list[DataStreamWriter], spark: SparkSession | None = None, partitions: int | None = None) -> None:
    """Drain the queries of one job side by side: start all, then wait for all.

    Raises if any query failed, after stopping the others.  With ``spark``
    and ``partitions``, new stateful queries start with that many state
    partitions.
    """
    if spark is None:
        queries = [w.trigger(availableNow=True).start() for w in writers]
    else:
        with state_partitions(spark, partitions):
            queries = [w.trigger(availableNow=True).start() for w in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def timed_run(make_writers: WritersFactory, seconds: float, interval: str = BATCH_INTERVAL) -> None:
    """Run the micro-batches of one job's queries for ``seconds``, stop, then publish the backlog and stop.

    ``make_writers`` builds the same queries (same checkpoints) each time it
    is called.  The closing pass takes the whole backlog, so it can outlast
    ``seconds``.
    """
    until = time.monotonic() + seconds
    queries = [micro_batch(w, interval) for w in make_writers()]
    try:
        for query in queries:
            query.awaitTermination(max(until - time.monotonic(), 0.001))
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    drain_all(make_writers())
