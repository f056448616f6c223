"""Roster CSV files stored as lines: parse, validate and type them.

Each roster file arrives as rows (file, line number, text). Line 1 is the
header, which may start with a byte-order mark and may list the four columns in
any order. A data line is split at commas outside double quotes; a field wholly
enclosed in quotes loses them. Files are joined to their header by name, so a
single huge file is handled like many small ones (adaptive execution splits a
skewed join partition).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROSTER_COLUMNS = ("student_id", "average_grade", "attendance", "major")
ID_PATTERN = r"^E[0-9]{3,}\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Commas followed by an even number of double quotes are outside quotes.
SPLIT_PATTERN = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """CSV fields of one line; a field enclosed in double quotes loses them."""
    parts = F.split(text, SPLIT_PATTERN, -1)
    return F.transform(parts, lambda f: F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1"))


@dataclass
class RosterParse:
    good: DataFrame  # file_name, line_no, student_id, average_grade, attendance, major
    rejected: DataFrame  # file_name, line_no, line, reason
    fields: DataFrame  # every non-empty data line with its header mapping and fields


def _headers(lines: DataFrame) -> DataFrame:
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(_strip_cr(F.regexp_replace(F.col("line"), "^\ufeff", ""))).alias("_h")
    )
    expected = F.array(*[F.lit(c) for c in sorted(ROSTER_COLUMNS)])
    ok = (F.size("_h") == len(ROSTER_COLUMNS)) & (F.array_sort("_h") == expected)
    return head.select(
        "file_name",
        ok.alias("_header_ok"),
        *[F.array_position("_h", c).cast("int").alias(f"_p_{c}") for c in ROSTER_COLUMNS],
    )


def roster_fields(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their fields and the header's column positions."""
    data = lines.where(F.col("line_no") > 1).withColumn("_text", _strip_cr(F.col("line")))
    data = data.where(F.length("_text") > 0).withColumn("_f", split_fields(F.col("_text")))
    return data.join(_headers(lines), "file_name", "left")


def _field(c: str) -> Column:
    return F.try_element_at(F.col("_f"), F.nullif(F.col(f"_p_{c}"), F.lit(0)))


def _bad_number(v: Column) -> Column:
    return (F.length(v) > 0) & ~v.rlike(DECIMAL_PATTERN)


def parse_roster(lines: DataFrame) -> RosterParse:
    """Split roster lines into typed good rows and rejected lines with a reason."""
    f = roster_fields(lines)
    sid, grade, att = _field("student_id"), _field("average_grade"), _field("attendance")
    reason = (
        F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit("header does not name the four roster columns"))
        .when(F.size("_f") != len(ROSTER_COLUMNS), F.concat(F.lit("expected 4 fields, found "), F.size("_f").cast("string")))
        .when(~sid.rlike(ID_PATTERN), F.lit("student_id is not E followed by at least three digits"))
        .when(_bad_number(grade), F.lit("average_grade is not a decimal number with a dot"))
        .when(_bad_number(att), F.lit("attendance is not a decimal number with a dot"))
    )
    f = f.withColumn("reason", reason)
    good = f.where(F.col("reason").isNull()).select(
        "file_name",
        F.col("line_no").cast("int"),
        sid.alias("student_id"),
        F.when(F.length(grade) > 0, grade.cast("double")).alias("average_grade"),
        F.when(F.length(att) > 0, att.cast("double")).alias("attendance"),
        _field("major").alias("major"),
    )
    rejected = f.where(F.col("reason").isNotNull()).select("file_name", F.col("line_no").cast("int"), "line", "reason")
    return RosterParse(good, rejected, f)


def infer_roster_types(lines: DataFrame) -> DataFrame:
    """One row per data line with each roster column typed from its text.

    A column whose non-empty values are all integers becomes ``bigint``, all
    decimal numbers ``double``, else ``string``. The type decision is one small
    aggregate; the typed table is then a single projection.
    """
    f = roster_fields(lines)
    values = {c: _field(c) for c in ROSTER_COLUMNS}
    checks = []
    for c, v in values.items():
        present = F.length(v) > 0
        checks += [
            F.count_if(present & ~v.rlike(INTEGER_PATTERN)).alias(f"{c}_not_int"),
            F.count_if(present & ~v.rlike(DECIMAL_PATTERN)).alias(f"{c}_not_dec"),
        ]
    stats = f.agg(*checks).first()
    cols = []
    for c, v in values.items():
        if stats[f"{c}_not_int"] == 0:
            t = "bigint"
        elif stats[f"{c}_not_dec"] == 0:
            t = "double"
        else:
            t = "string"
        typed = v if t == "string" else F.when(F.length(v) > 0, v.cast(t))
        cols.append(typed.alias(c))
    return f.select("file_name", F.col("line_no").cast("int"), *cols)


def column_types(fields: DataFrame, keys: tuple[str, ...] = ("file_name", "column_name")) -> DataFrame:
    """What the text in each file's columns can be loaded as.

    ``fields`` has the ``keys`` and a ``value`` for each line. ``inferred_type`` is ``number`` when
    all non-empty values are decimal numbers with a dot, ``empty`` when there are none, else
    ``text``. Values are only counted, so a file of any length costs one row per task.
    """
    present = F.length("value") > 0
    counted = fields.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.count_if(~F.coalesce(present, F.lit(False))).alias("n_missing"),
        F.count_if(present & ~F.col("value").rlike(DECIMAL_PATTERN)).alias("_text"),
    )
    kind = F.when(F.col("n_rows") == F.col("n_missing"), "empty").when(F.col("_text") == 0, "number").otherwise("text")
    return counted.select(*keys, kind.alias("inferred_type"), "n_rows", "n_missing")
