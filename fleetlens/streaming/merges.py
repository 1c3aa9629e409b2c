"""``foreachBatch`` merges: a last-write-wins point table fed by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.upsert import merge_points


def upsert_points(points: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch into the point table by series point.

    The merge keeps the highest seq per key, so a replayed batch (after a
    failure between write and commit) or batches in any order leave the same
    table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_points(batch.sparkSession, batch, table_path)

    writer = points.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
