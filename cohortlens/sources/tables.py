"""The Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; columns are pruned at the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
