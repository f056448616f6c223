"""Stored analysis results: nested JSON documents, written and read back.

A result document is one row of nested structs written with Spark's JSON
writer (UTF-8, non-ASCII kept). Lists that grow with the data (outlier records)
follow as further lines of the same shape, each with a slice of the list, so no
task holds a whole one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ZSCORE_STUDENT = "struct<student_id:string, average_grade:double, attendance:double, major:string, z_score:double, type_z:string>"
ZSCORE_DETECTION_SCHEMA = (
    "zscore_detection struct<parameters: struct<mean: double, std_dev: double, z_threshold: double>, "
    f"n_outliers: bigint, students: array<{ZSCORE_STUDENT}>>"
)
#: A slice of a list holds up to 2 to the power of this many records.
SLICE_BITS = 13
#: What a scan for outlier ids reads of a document; each student as text, so that an odd one spoils no other.
LISTED_STUDENTS = "zscore_detection struct<students: array<string>>"
_STRICT = {"allowSingleQuotes": "false"}


def write_result_document(doc: DataFrame, path: str) -> str:
    """Write a one-row DataFrame of nested columns as a JSON document folder."""
    doc.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").json(path)
    return path


def append_result_list(rows: DataFrame, columns: list[str], place: str, path: str, order: str = "student_id") -> None:
    """Add the records of ``rows`` to a stored document, as slices of the list at
    ``place`` (``"group.list"`` or ``"list"``), each sorted by the number in its ids."""
    slice_of = F.shiftright(F.monotonically_increasing_id(), SLICE_BITS)
    number = F.substring(F.col(order), 2, 1 << 30).try_cast("bigint")
    entries = F.sort_array(F.collect_list(F.struct(number.alias("k"), F.struct(*columns).alias("r"))))
    *group, name = place.split(".")
    records = rows.withColumn("_slice", slice_of).groupBy("_slice").agg(F.transform(entries, lambda e: e["r"]).alias(name))
    line = F.struct(name).alias(group[0]) if group else F.col(name)
    records.select(line).write.mode("append").option("encoding", "UTF-8").json(path)


def read_result_document(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read stored documents back with an explicit schema (one per line)."""
    return spark.read.schema(schema).json(path)


def read_result_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Lines stored under ``path``, each a JSON document, as (path, body); a missing path
    gives no rows."""
    try:
        df = spark.read.text(path)
    except Exception as exc:  # a missing result folder is an empty input
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "path string, body string")
        raise
    return df.select(F.input_file_name().alias("path"), F.col("value").alias("body"))


@dataclass
class OutlierIdScan:
    ids: DataFrame  # student_id, n_documents
    health: DataFrame  # n_documents, n_readable, n_unreadable


def outlier_ids_from_bodies(bodies: DataFrame, body_col: str = "body") -> OutlierIdScan:
    """Distinct z-score outlier ids listed in result documents.

    A body is readable when it is one whole JSON value; null, truncated and other bodies are
    counted as unreadable and skipped. Documents without the list, or with an
    empty list, contribute nothing, and neither do elements without an id. Ids are taken as written.
    """
    # The reader ignores what follows a value. In a list before a 1, only a single whole value gives two elements.
    elements = F.from_json(F.concat(F.lit("["), F.col(body_col), F.lit(", 1]")), "array<string>", _STRICT)
    parsed = bodies.select(F.coalesce(F.size(elements) == 2, F.lit(False)).alias("_readable"), F.col(body_col).alias("_body"))
    students = F.from_json("_body", LISTED_STUDENTS, _STRICT)["zscore_detection"]["students"]
    student_ids = F.transform(students, lambda s: F.get_json_object(s, "$.student_id"))
    docs = parsed.where("_readable").select(F.array_distinct(F.filter(student_ids, lambda i: i.isNotNull())).alias("_ids"))
    ids = docs.select(F.explode("_ids").alias("student_id")).groupBy("student_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_documents")
    )
    health = parsed.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_documents"),
        F.count_if("_readable").cast("bigint").alias("n_readable"),
        F.count_if(~F.col("_readable")).cast("bigint").alias("n_unreadable"),
    )
    return OutlierIdScan(ids, health)
