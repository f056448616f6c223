"""Tables kept current from a stream, without ever changing a file in place.

Every batch adds its rows to a folder of its own, and every state of the table is a new
folder that readers see only once it is complete. A job that stops at any point leaves the
last complete state readable; a replayed batch adds rows that are there already, so what is
built from the batches must not depend on repeated rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "_batch"


class VersionedTable:
    """``batches`` holds what arrived, ``versions`` the states of the table, and ``complete``
    an empty file for each finished state, named for the last batch that it includes."""

    def __init__(self, spark: SparkSession, path: str, batch_schema: StructType):
        self.spark = spark
        self.path = path
        self.batch_schema = batch_schema

    def add_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{self.path}/batches/{BATCH}={batch_id}")

    def batches(self) -> DataFrame:
        """All rows that arrived, with the number of their batch."""
        if not self._names("batches", f"{BATCH}=*"):
            return self.spark.createDataFrame([], self.batch_schema).withColumn(BATCH, F.lit(0).cast("long"))
        schema = StructType([*self.batch_schema.fields, StructField(BATCH, LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/batches")

    def last_batch(self) -> int:
        """Number of the newest batch; -1 before the first."""
        return max((int(n.split("=")[1]) for n in self._names("batches", f"{BATCH}=*")), default=-1)

    def latest(self) -> tuple[int, DataFrame] | None:
        """The last batch that the newest complete state includes, and its rows."""
        names = self._names("complete", "*")
        if not names:
            return None
        newest = max(names, key=lambda n: int(n.split("_")[0]))
        return int(newest.split("_")[0]), self.spark.read.parquet(f"{self.path}/versions/{newest}")

    def publish(self, rows: DataFrame, last_batch: int) -> DataFrame:
        """Write a new state next to the others, then let readers see it."""
        name = f"{last_batch}_{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/versions/{name}")
        files, marker = self._files(f"{self.path}/complete/{name}")
        files.create(marker).close()
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/versions/{name}")

    def _files(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _names(self, folder: str, pattern: str) -> list[str]:
        """Names in a folder; none if it is missing. Any other trouble is an error."""
        files, place = self._files(f"{self.path}/{folder}/{pattern}")
        return [s.getPath().getName() for s in files.globStatus(place) or []]
