"""Marks ingested from a stream: a deduplicated table and per-subject z flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.numeric import is_value, normalized_text
from ..operators.records import MARK_MAX, MARK_MIN

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB (on local disk, checkpointed), since
    every record id ever seen must be remembered."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBackedStateStoreProvider" in (spark.conf.get(key, "") or ""):
        spark.conf.set(key, ROCKSDB)


def run_marks_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint_dir: str,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Append every new mark to ``table_path`` once per record id and stop.

    Deduplication is stateful (a re-delivery in any later batch is dropped) and
    the Parquet sink commits each batch exactly once with the checkpoint.
    """
    _use_disk_state(spark)
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_dir)
    query = (
        stream.dropDuplicates(["record_id"])
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table_path)


def _write_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    m = F.col("mark")
    used = batch.withColumn("subject", normalized_text("subject")).where(is_value(m) & (m >= MARK_MIN) & (m <= MARK_MAX))
    used = used.select("record_id", "student_id", "subject", "mark").persist()
    # Each batch owns one folder, rewritten whole on a replay: idempotent.
    used.write.mode("overwrite").parquet(f"{out_dir}/marks/batch={batch_id}")
    used.groupBy("subject").agg(
        F.count("mark").alias("n"), F.avg("mark").alias("mean"), (F.var_pop("mark") * F.count("mark")).alias("m2")
    ).write.mode("overwrite").parquet(f"{out_dir}/moments/batch={batch_id}")
    used.unpersist()


def run_mark_zscore_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_dir: str,
    checkpoint_dir: str,
    threshold: float = 2.0,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Deduplicate arriving marks, store the usable ones and their per-subject
    moments batch by batch, and return the current flags."""
    _use_disk_state(spark)
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_dir)
    query = (
        stream.dropDuplicates(["record_id"])
        .writeStream.foreachBatch(lambda batch, batch_id: _write_batch(batch, batch_id, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_mark_flags(spark, out_dir, threshold)


def current_mark_flags(spark: SparkSession, out_dir: str, threshold: float = 2.0) -> DataFrame:
    """Marks beyond ``threshold`` sample sds of their subject, from the stored
    batches. Per-batch moments are pooled exactly (Chan et al.)."""
    moments = spark.read.parquet(f"{out_dir}/moments")
    pooled = moments.groupBy("subject").agg(
        F.sum("n").alias("pooled_n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("pooled_mean")
    )
    m2 = moments.join(pooled, "subject").groupBy("subject", "pooled_n", "pooled_mean").agg(
        F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("pooled_mean")) ** 2).alias("pooled_m2")
    )
    sd = F.when(F.col("pooled_n") > 1, F.sqrt(F.col("pooled_m2") / (F.col("pooled_n") - 1)))
    stats = m2.select("subject", F.col("pooled_mean").alias("MEAN"), sd.alias("SD"))
    marks = spark.read.parquet(f"{out_dir}/marks").drop("batch")
    z = F.try_divide(F.col("mark") - F.col("MEAN"), F.col("SD"))
    flagged = marks.join(stats, "subject").withColumn("z_score", F.when(F.col("SD") > 0, z)).where(
        F.abs(F.col("z_score")) > threshold
    )
    return flagged.select(
        "record_id", "student_id", "subject", "mark", "z_score",
        F.when(F.col("z_score") < 0, "low").otherwise("high").alias("type_z"),
    )
