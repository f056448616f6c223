"""Per-student attendance rates maintained from a stream of roll-call events.

Each batch stores the counted roll call of every student and session that it carries. The
rates of the students touched since the last run are then computed anew from all their
stored roll calls, with the same expressions as the batch job; the others keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.records import attendance_rates, final_roll_calls
from ..sources.versions import BATCH, VersionedTable


def refresh_rates(table: VersionedTable) -> DataFrame:
    """Current rates per student, as a new state of the table.

    A student's roll calls are reduced per session before they meet, so one with a large
    share of all events is spread over tasks.
    """
    known, last = table.latest(), table.last_batch()
    calls = table.batches()
    if known is None:
        return table.publish(attendance_rates(calls), last)
    done, rates = known
    if done == last:
        return rates
    touched = calls.where(F.col(BATCH) > done).select("student_id").distinct()
    anew = attendance_rates(calls.join(touched, "student_id", "left_semi"))
    return table.publish(rates.join(touched, "student_id", "left_anti").unionByName(anew), last)


def run_attendance_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint_dir: str,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Process every roll-call file that has arrived and stop; returns the rates.

    A run that stops between any two steps loses nothing: the next one repeats them.
    """
    stored = final_roll_calls(spark.createDataFrame([], schema)).schema
    table = VersionedTable(spark, table_path, stored)
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: table.add_batch(final_roll_calls(batch), batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return refresh_rates(table)
