"""Streaming usage counters: broker usage reports to per (user, day, app) totals.

Each micro-batch is parsed, its bad records quarantined with the raw value, and its
accepted records logged to the batch's own folder, overwritten if the batch is replayed.
The counters keep one record per (partition, offset) of that log and add them up, however
late a first delivery or a copy arrives, and the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import usage as ops
from quarry.streaming.sources import batch_folder_writer


def start_usage_counters(stream: DataFrame, folder: str, quarantine: str, checkpoint: str,
                         trigger: dict | None = None):
    """Start the counter query; ``trigger`` defaults to micro-batches every 5 seconds."""
    def accepted(batch: DataFrame, batch_id: int) -> DataFrame:
        return ops.parse_usage_messages(batch)[0]

    def quarantine_bad(batch: DataFrame, batch_id: int) -> None:
        _, rejected = ops.parse_usage_messages(batch)
        rejected.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(batch_folder_writer(folder, accepted, quarantine_bad))
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_usage_counters(spark: SparkSession, folder: str) -> DataFrame:
    """(month, user_id, day, package, active_ms) over every logged record, each delivery key once."""
    records = spark.read.parquet(folder).dropDuplicates(ops.MESSAGE_KEY)
    return ops.usage_by_day_app(ops.usage_increments(records))
