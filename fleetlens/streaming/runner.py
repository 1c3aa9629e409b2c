"""Starting and finishing streaming queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def finish(query: StreamingQuery) -> None:
    """Wait for an available-now query to end and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_batches(query: StreamingQuery, batches: int) -> None:
    """Let a query run until it has completed ``batches`` micro-batches, then stop it."""
    try:
        while True:
            error = query.exception()
            if error is not None:
                raise error
            progress = query.lastProgress
            # Progress is reported once a batch has completed.
            if progress is not None and progress["batchId"] >= batches - 1:
                return
            time.sleep(0.2)
    finally:
        query.stop()
