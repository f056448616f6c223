"""The current students table, kept up to date from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators.records import merge_student_changes
from ..sources.versions import VersionedTable


def refresh_students(table: VersionedTable, snapshot: DataFrame) -> DataFrame:
    """The snapshot with all stored changes applied, as a new state of the table.

    Late, older changes never win over newer ones, and repeated changes count once, so the
    result is that of the batch merge. Without new batches the newest state is returned.
    """
    known, last = table.latest(), table.last_batch()
    if known and known[0] == last:
        return known[1]
    return table.publish(merge_student_changes(snapshot, table.batches()), last)


def run_student_updates_stream(
    spark: SparkSession,
    snapshot: DataFrame,
    source_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint_dir: str,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Take in every change file that has arrived in ``source_dir``, refresh the table and stop.

    Progress is kept in ``checkpoint_dir``; a later run continues with the files that arrived
    since. A run that stops between any two steps loses nothing: the next one repeats them.
    """
    table = VersionedTable(spark, table_path, schema)
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(table.add_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return refresh_students(table, snapshot)
