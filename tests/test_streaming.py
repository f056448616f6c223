"""Streaming jobs: input lands in several deliveries and the job is restarted
after each one; the final tables must equal the batch jobs on the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import records as REC
from cohortlens.session import new_run_dir
from cohortlens.sources.versions import VersionedTable
from cohortlens.streaming.attendance import run_attendance_stream
from cohortlens.streaming.marks import run_mark_zscore_stream, run_marks_ingest
from cohortlens.streaming.updates import run_student_updates_stream

T0 = dt.datetime(2025, 9, 1, 7, 0, 0)


def _deliveries(df, order_col, rounds=3):
    ranked = df.withColumn("_r", F.ntile(rounds).over(Window.orderBy(order_col, df.columns[0])))
    return [ranked.where(F.col("_r") == i).drop("_r") for i in range(1, rounds + 1)]


def _events(spark):
    rows = []
    eid = 0
    for s in range(6):
        for h in range(5):
            eid += 1
            status = ["present", "absent", " Late", "EXCUSED", None][(s + h) % 5]
            rows.append((eid, f"E{s:03d}", T0 + dt.timedelta(hours=h), status, 5 if status == " Late" else None,
                         T0 + dt.timedelta(hours=h, minutes=1), "web"))
    rows += rows[:4]  # re-sent events
    # Corrections arriving a day late for two sessions.
    rows.append((1000, "E000", T0, "excused", None, T0 + dt.timedelta(days=1), "web"))
    rows.append((1001, "E001", T0 + dt.timedelta(hours=1), "present", None, T0 + dt.timedelta(days=2), "web"))
    return spark.createDataFrame(rows, "event_id long, student_id string, session_start timestamp, status string, "
                                       "minutes_late int, recorded_at timestamp, device string")


def test_attendance_stream_equals_batch(spark):
    events = _events(spark)
    root = new_run_dir(spark, "test-att-stream")
    for part in _deliveries(events, "recorded_at"):
        part.write.mode("append").parquet(f"{root}/landing")
        result = run_attendance_stream(spark, f"{root}/landing", events.schema, f"{root}/tables", f"{root}/ckpt")
    assert sorted(result.collect()) == sorted(REC.attendance_rates(events).collect())
    again = run_attendance_stream(spark, f"{root}/landing", events.schema, f"{root}/tables", f"{root}/ckpt")
    assert sorted(again.collect()) == sorted(result.collect())


def _marks(spark):
    rows = []
    for i in range(300):
        mark = [None, 25.0, float("nan")][i % 3] if i % 37 == 0 else 8.0 + (i * 13) % 7 + (11.5 if i % 29 == 0 else 0.0)
        rows.append((i, f"E{i % 20:03d}", [" Maths", "maths", "history"][i % 3], mark, T0 + dt.timedelta(minutes=i)))
    rows += [rows[5], rows[150]]  # re-deliveries in later batches
    rows.append((999, "E001", "maths", 0.0, T0 + dt.timedelta(days=3)))
    return spark.createDataFrame(rows, "record_id long, student_id string, subject string, mark double, recorded_at timestamp")


def test_marks_ingest_drops_redeliveries_across_batches(spark):
    marks = _marks(spark)
    root = new_run_dir(spark, "test-marks-stream")
    for part in _deliveries(marks, "recorded_at"):
        part.write.mode("append").parquet(f"{root}/landing")
        table = run_marks_ingest(spark, f"{root}/landing", marks.schema, f"{root}/marks", f"{root}/ckpt")
    assert table.count() == marks.select("record_id").distinct().count() == 301

    def key(df):
        return sorted((r["record_id"], r["subject"], None if r["mark"] != r["mark"] else r["mark"]) for r in df.collect())

    assert key(table) == key(REC.dedup_by_key(marks, "record_id"))


def test_mark_zscore_stream_equals_batch(spark):
    marks = _marks(spark)
    root = new_run_dir(spark, "test-z-stream")
    for part in _deliveries(marks, "recorded_at"):
        part.write.mode("append").parquet(f"{root}/landing")
        flags = run_mark_zscore_stream(spark, f"{root}/landing", marks.schema, f"{root}/out", f"{root}/ckpt")
    from cohortlens.operators import univariate as U

    clean = REC.clean_marks(marks).where(F.col("_used"))
    want = U.zscore_outliers(clean, "mark", 2.0, ["subject"], keep=("record_id", "student_id"))
    got = {r["record_id"]: round(r["z_score"], 9) for r in flags.collect()}
    assert got == {r["record_id"]: round(r["z_score"], 9) for r in want.collect()}
    assert got


def test_student_updates_stream_equals_batch(spark):
    from test_records_sources import CHANGE_SCHEMA, CHANGES, _snapshot

    changes = spark.createDataFrame(CHANGES, CHANGE_SCHEMA)
    snap = _snapshot(spark)
    root = new_run_dir(spark, "test-upd-stream")
    for part in _deliveries(changes, "ingested_at"):
        part.write.mode("append").parquet(f"{root}/landing")
        current = run_student_updates_stream(spark, snap, f"{root}/landing", changes.schema, f"{root}/students", f"{root}/ckpt")
    assert sorted(current.collect()) == sorted(REC.merge_student_changes(snap, changes).collect())


def test_interrupted_runs_lose_nothing(spark, monkeypatch):
    from test_records_sources import CHANGE_SCHEMA, CHANGES, _snapshot

    changes, snap = spark.createDataFrame(CHANGES, CHANGE_SCHEMA), _snapshot(spark)
    root = new_run_dir(spark, "test-crash")

    def run():
        return run_student_updates_stream(spark, snap, f"{root}/landing", changes.schema, f"{root}/students", f"{root}/ckpt")

    first, *later = _deliveries(changes, "ingested_at")
    first.write.mode("append").parquet(f"{root}/landing")
    before = sorted(run().collect())
    for part in later:
        part.write.mode("append").parquet(f"{root}/landing")
    table = VersionedTable(spark, f"{root}/students", changes.schema)

    def stop(*_):
        raise OSError("stopped between writing the new state and showing it")

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_files", lambda self, path, real=VersionedTable._files: stop() if "/complete/" in path and "*" not in path else real(self, path))
        with pytest.raises(OSError, match="stopped"):
            run()
    assert sorted(table.latest()[1].collect()) == before  # readers keep the last complete state
    assert sorted(run().collect()) == sorted(REC.merge_student_changes(snap, changes).collect())


def test_unreadable_folder_is_an_error(spark, monkeypatch):
    table = VersionedTable(spark, new_run_dir(spark, "test-unreadable"), spark.range(0).schema)
    assert table.latest() is None and table.last_batch() == -1 and table.batches().count() == 0
    table.path = "nosuchstore://anywhere/students"
    with pytest.raises(Exception, match="nosuchstore"):
        table.latest()


def test_one_student_with_most_events(spark):
    events = _events(spark)
    many = spark.range(3000).select(
        (F.col("id") + 5000).alias("event_id"), F.lit("E001").alias("student_id"),
        F.timestamp_seconds(F.lit(1_760_000_000) + F.col("id") * 3600).alias("session_start"), F.lit("late").alias("status"),
        F.lit(1).alias("minutes_late"), F.timestamp_seconds(F.lit(1_760_000_000) + F.col("id") * 3600).alias("recorded_at"), F.lit("web").alias("device"),
    )
    root = new_run_dir(spark, "test-att-hot")
    for part in (events, many):
        part.write.mode("append").parquet(f"{root}/landing")
        result = run_attendance_stream(spark, f"{root}/landing", events.schema, f"{root}/tables", f"{root}/ckpt")
    assert sorted(result.collect()) == sorted(REC.attendance_rates(events.unionByName(many)).collect())
