import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import records as REC
from cohortlens.operators import synthetic as SYN
from cohortlens.session import new_run_dir
from cohortlens.sources.results import outlier_ids_from_bodies, read_result_bodies
from cohortlens.sources.roster import infer_roster_types, parse_roster
from cohortlens.sources.versions import VersionedTable
from cohortlens.streaming.updates import refresh_students

T0 = dt.datetime(2025, 9, 1, 8, 0, 0)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_attendance_rates_corrections_and_resends(spark):
    rows = [
        (1, "E001", ts(0), "present", None, ts(0.1)),
        (1, "E001", ts(0), "present", None, ts(0.1)),  # exact re-send
        (2, "E001", ts(1), " ABSENT", None, ts(1.1)),
        (3, "E001", ts(1), "excused", None, ts(30)),  # later correction wins
        (4, "E001", ts(2), "late", 12, ts(2.1)),
        (5, "E001", ts(3), None, 5, ts(3.1)),  # null status ignored
        (6, "E002", ts(0), "absent", None, ts(0.2)),
        (7, "E002", ts(0), "Late", None, ts(0.2)),  # same time: larger id wins
        (8, "E003", ts(0), "excused", None, ts(0.2)),
    ]
    df = spark.createDataFrame(rows, "event_id long, student_id string, session_start timestamp, status string, minutes_late int, recorded_at timestamp")
    got = {r["student_id"]: r for r in REC.attendance_rates(df).collect()}
    e1 = got["E001"]
    assert (e1["n_present"], e1["n_late"], e1["n_absent"], e1["n_excused"]) == (1, 1, 0, 1)
    assert e1["attendance"] == 100.0 and e1["total_minutes_late"] == 12
    assert got["E002"]["n_late"] == 1 and got["E002"]["total_minutes_late"] == 0
    assert got["E003"]["attendance"] is None


def test_marks_average_rules(spark):
    rows = [
        (1, "E001", "T1", 2, 10.0), (1, "E001", "T1", 2, 10.0),  # re-delivery
        (2, "E001", "T1", 1, 16.0), (3, "E001", "T2", 3, None), (4, "E001", "T2", 1, 25.0),
        (5, "E001", "T2", 1, float("nan")), (6, "E002", "T3", 4, 0.0),
    ]
    df = spark.createDataFrame(rows, "record_id long, student_id string, term string, coefficient int, mark double")
    got = {(r["student_id"], r["term"]): r for r in REC.student_marks_average(df).collect()}
    assert got[("E001", "T1")]["avg_mark"] == pytest.approx(12.0)
    assert got[("E001", "T2")]["avg_mark"] is None and got[("E001", "T2")]["n_missing"] == 1
    assert got[("E001", "T2")]["n_invalid"] == 2
    assert got[("E001", "ALL")]["n_marks"] == 2 and got[("E001", "ALL")]["avg_mark"] == pytest.approx(12.0)
    assert got[("E002", "ALL")]["avg_mark"] == 0.0
    assert len(got) == 5


def _snapshot(spark):
    # Made-up students.
    return spark.createDataFrame(
        [("E001", "Dupont Éloïse", 1001, 2024, 12.0, 90.0, "literary", ts(-100)),
         ("E002", "Plato", 1002, 2025, 9.0, 70.0, "scientific", ts(-100)),
         ("E003", "A B", 1003, 2026, 15.0, 99.0, "literary", ts(-100))],
        "student_id string, full_name string, school_id bigint, cohort_year int, average_grade double, attendance double, major string, exported_at timestamp",
    )


CHANGE_SCHEMA = ("change_id long, student_id string, op string, changed_at timestamp, ingested_at timestamp, "
                 "school_id bigint, average_grade double, attendance double, major string")
# A made-up change feed: late and older changes, a delete, an insert, a re-send, a tie.
CHANGES = [
    (10, "E001", "update", ts(5), ts(5.1), 1001, 13.0, 91.0, "literary"),
    (11, "E001", "UPDATE", ts(3), ts(50), 1009, 1.0, 1.0, "literary"),  # late and older: loses
    (12, "E002", "delete", ts(4), ts(4.1), None, None, None, None),
    (13, "E004", "insert", ts(6), ts(6.1), 1004, 11.0, None, "scientific"),
    (13, "E004", "insert", ts(6), ts(6.1), 1004, 11.0, None, "scientific"),  # re-sent
    (14, "E003", "update", ts(7), ts(7.1), 1003, 15.5, 98.0, "literary"),
    (15, "E003", "update", ts(7), ts(7.2), 1003, 16.0, 97.0, "literary"),  # same time, larger id wins
]


def test_student_updates_merge_rules(spark):
    got = {r["student_id"]: r for r in REC.merge_student_changes(_snapshot(spark), spark.createDataFrame(CHANGES, CHANGE_SCHEMA)).collect()}
    assert set(got) == {"E001", "E003", "E004"}
    assert got["E001"]["average_grade"] == 13.0 and got["E001"]["full_name"] == "Dupont Éloïse"
    assert got["E003"]["average_grade"] == 16.0
    assert got["E004"]["full_name"] is None and got["E004"]["attendance"] is None


def test_students_table_upserts_are_idempotent_and_order_free(spark):
    changes = spark.createDataFrame(CHANGES, CHANGE_SCHEMA)
    want = sorted(REC.merge_student_changes(_snapshot(spark), changes).collect())
    table = VersionedTable(spark, new_run_dir(spark, "test-students"), changes.schema)
    for i in range(len(CHANGES)):  # newest first, one change per batch
        table.add_batch(spark.createDataFrame([CHANGES[-1 - i]], CHANGE_SCHEMA), i)
    table.add_batch(changes, len(CHANGES) - 1)  # replaying the whole feed changes nothing
    assert sorted(refresh_students(table, _snapshot(spark)).collect()) == want


def test_students_validation(spark):
    df = spark.createDataFrame(
        [("E001", 12.0, 90.0, " Literary"), ("E002", 20.5, 90.0, "literary"), ("E003", float("nan"), 90.0, "literary"),
         ("E004", 12.0, 101.0, "scientific"), ("E005", 12.0, 90.0, "arts"), ("E006", 20.0, 0.0, "SCIENTIFIC")],
        "student_id string, average_grade double, attendance double, major string",
    )
    got = {r["student_id"]: r for r in REC.students_validation(df).collect()}
    assert got["E001"]["valid"] and got["E001"]["major_clean"] == "literary" and got["E001"]["reason"] is None
    assert got["E006"]["valid"]
    for k in ("E002", "E003", "E004", "E005"):
        assert not got[k]["valid"] and got[k]["reason"]


def test_roster_parsing(spark):
    # Made-up roster lines covering the awkward cases.
    lines = [
        ("a.csv", 1, "\ufeffstudent_id,major,attendance,average_grade\r"),
        ("a.csv", 2, "E001,literary,90.5,12.25\r"),
        ("a.csv", 3, 'E002,"scientific, maths",88,"12,5"'),
        ("a.csv", 4, "E003,literary,abs,11"),
        ("a.csv", 5, ""),
        ("a.csv", 6, "E004,literary,,"),
        ("a.csv", 7, "E004,literary,,"),
        ("a.csv", 8, "E12,literary,80,10"),
        ("a.csv", 9, "E005,literary,80,10,extra"),
        ("a.csv", 10, 'E006,"scientific, maths",88,13.5'),
        ("b.csv", 1, "id,grade,att,major"),
        ("b.csv", 2, "E001,1,2,x"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    parsed = parse_roster(df)
    good = {(r["file_name"], r["line_no"]): r for r in parsed.good.collect()}
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in parsed.rejected.collect()}
    assert set(good) == {("a.csv", 2), ("a.csv", 6), ("a.csv", 7), ("a.csv", 10)}
    assert good[("a.csv", 2)]["average_grade"] == 12.25 and good[("a.csv", 2)]["attendance"] == 90.5
    assert good[("a.csv", 6)]["average_grade"] is None
    assert good[("a.csv", 10)]["major"] == "scientific, maths"
    assert set(bad) == {("a.csv", 3), ("a.csv", 4), ("a.csv", 8), ("a.csv", 9), ("b.csv", 2)}
    typed = infer_roster_types(df)
    assert len(typed.collect()) == 9


def test_result_documents(spark):
    # Made-up stored result bodies: good, pretty-printed, truncated, missing, without list, repeated id.
    docs = [
        json.dumps({"zscore_detection": {"n_outliers": 2, "students": [{"student_id": "E001"}, {"student_id": "E002"}]}}),
        json.dumps({"zscore_detection": {"students": [{"student_id": "E001"}, {"student_id": "E001"}]}}, indent=2),
        '{"zscore_detection": {"students": [{"student_id": "E009"',
        None,
        json.dumps({"zscore_detection": {"n_outliers": 0}}),
        json.dumps({"zscore_detection": {"students": []}}),
        json.dumps({"zscore_detection": {"students": [{"student_id": " e003 "}]}}),
    ]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "file_id long, body string")
    scan = outlier_ids_from_bodies(df)
    assert {r["student_id"]: r["n_documents"] for r in scan.ids.collect()} == {"E001": 2, "E002": 1, " e003 ": 1}
    h = scan.health.first()
    assert (h["n_documents"], h["n_unreadable"]) == (7, 2)
    missing = read_result_bodies(spark, new_run_dir(spark, "absent") + "/nothing")
    assert outlier_ids_from_bodies(missing).ids.count() == 0


def test_synthetic_tables_are_reproducible_and_bounded(spark):
    a = SYN.noisy_score_label(spark, 3000, 1976473691, partitions=1).orderBy("student_id").collect()
    b = SYN.noisy_score_label(spark, 3000, 1976473691, partitions=7).orderBy("student_id").collect()
    assert a == b
    t = SYN.correlated_table(spark, 20000, 7)
    s = t.agg(F.min("average_grade"), F.max("average_grade"), F.min("attendance"), F.max("attendance"),
              F.avg("average_grade"), F.corr("average_grade", "attendance")).first()
    assert s[0] >= 4.0 and s[1] <= 19.5 and s[2] >= 55 and s[3] <= 100
    assert abs(s[4] - 11.8) < 0.1 and abs(s[5] - 0.567) < 0.03
    ids = [r[0] for r in SYN.correlated_table(spark, 1001, 1).orderBy(F.col("student_id").substr(2, 9).cast("int")).select("student_id").collect()]
    assert ids[0] == "E001" and ids[998] == "E999" and ids[-1] == "E1001"


def test_type_inference_on_clean_lines(spark):
    # Made-up roster file whose columns are all well formed.
    lines = [("c.csv", 1, "student_id,average_grade,attendance,major"),
             ("c.csv", 2, "E001,12.5,90,literary"), ("c.csv", 3, "E002,,100,scientific"), ("c.csv", 4, "E003,9,,literary")]
    typed = infer_roster_types(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    types = dict(typed.dtypes)
    assert types["average_grade"] == "double" and types["attendance"] == "bigint" and types["major"] == "string"
    rows = {r["line_no"]: r for r in typed.collect()}
    assert rows[3]["average_grade"] is None and rows[4]["attendance"] is None and rows[2]["average_grade"] == 12.5


def test_attendance_rates_combine_events_by_hash(spark):
    """The latest event counts, also among unknown statuses and ids far apart, without sorting the events."""
    rows = [
        (1, "E001", ts(0), "present", None, ts(1)),
        (2**62, "E001", ts(0), "sick bay", 3, ts(1)),  # same time: larger id wins, and counts as no known status
        (2**62, "E001", ts(1), "absent", None, ts(1)),
        (3, "E001", ts(1), "\tLate ", 7, ts(2)),
        (4, "E001", ts(2), "late", -2, ts(2)),
    ]
    df = spark.createDataFrame(rows, "event_id long, student_id string, session_start timestamp, status string, minutes_late int, recorded_at timestamp")
    rates = REC.attendance_rates(df)
    (got,) = rates.collect()
    assert (got["n_present"], got["n_late"], got["n_absent"], got["total_minutes_late"], got["attendance"]) == (0, 2, 0, 5, 100.0)
    assert "SortAggregate" not in rates._jdf.queryExecution().executedPlan().toString()
