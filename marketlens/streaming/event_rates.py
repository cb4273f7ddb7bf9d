"""Events per type over a sliding hour, with rows that arrive too late set aside.

``events`` has ``ts`` (when it happened), ``arrived_at`` (when it reached the
stream) and ``event_type``.  A row is late if more than ``LATENESS`` lies between
the two.  That depends on the row alone, so no choice of batches changes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.expressions import epoch_micros, wall_clock

LATENESS = "60 minutes"
WINDOW, SLIDE = "1 hour", "15 minutes"
_RATES = "window_start timestamp_ntz, event_type string, events long"


def in_time() -> Column:
    """False for late rows and for rows without a time."""
    return F.coalesce(F.col("arrived_at") - F.col("ts") <= F.expr(f"INTERVAL {LATENESS}"), F.lit(False))


def start_late_rows(events: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append late rows and rows without a time, unchanged, to a table of their own."""
    return (events.where(~in_time()).drop("arrived_at").writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))


def start_rates(events: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Count rows in time per window and type; each batch appends the counts that it changed.

    Rows should reach the stream in order of arrival: a window's state is dropped
    once the latest event is LATENESS past its end, when no row in time can still
    fall into it.
    """
    clock = events.where(in_time()).select("event_type", F.timestamp_micros(epoch_micros("ts")).alias("clock")).withWatermark("clock", LATENESS)
    counts = clock.groupBy(F.window("clock", WINDOW, SLIDE).alias("w"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    rows = counts.select(wall_clock(F.unix_micros("w.start")).alias("window_start"), "event_type", "events")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(out_path)

    return rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def rates(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest count of every window.

    Counts only grow, so it is the highest one written; a batch that ran twice
    after a stop changes nothing.
    """
    written = spark.read.schema(_RATES).parquet(out_path)
    return written.groupBy("window_start", "event_type").agg(F.max("events").alias("events"))
