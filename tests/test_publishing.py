"""Dashboard publishing, versioned tables, writers, ingestion and the loan
state upsert, on small rows built here."""

import datetime as dt
import json
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendwatch.plans import dashboard as db
from lendwatch.plans import ingest
from lendwatch.plans.upsert import LoanStateTable
from lendwatch.sources import schemas
from lendwatch.sources import writers
from lendwatch.sources.versioned import VersionedTable
from lendwatch.workspace import scratch_dir


def series(spark, rows):
    return spark.createDataFrame(rows, db.SERIES_SCHEMA)


def keys(spark, pairs):
    return spark.createDataFrame(pairs, "screen string, metric string")


def test_pack_keeps_order_nulls_and_empty_slots(spark):
    s = series(spark, [("s", "a", 2, "y", None), ("s", "a", 1, "x", 1.5), ("s", "a", 3, "z", 3.0)])
    packed = {(r["screen"], r["metric"]): (r["labels"], r["datasets"])
              for r in db.pack_series(s, keys(spark, [("s", "a"), ("s", "b")])).collect()}
    assert packed == {("s", "a"): (["x", "y", "z"], [1.5, None, 3.0]), ("s", "b"): ([], [])}


def test_replacing_one_slot_leaves_the_others(spark):
    store = db.DashboardStore(spark, scratch_dir(spark, "test-store"))
    first = series(spark, [("screen1", "timeToContact", 1, "June 1", 2.0), ("screen2", "production", 1, "June 1", 5.0)])
    store.replace(db.pack_series(first, keys(spark, [("screen1", "timeToContact"), ("screen2", "production")])))
    second = series(spark, [("screen2", "production", 1, "June 2", 7.0)])
    store.replace(db.pack_series(second, keys(spark, [("screen2", "production")])))
    cur = {(r["screen"], r["metric"]): r["labels"] for r in store.current().collect()}
    assert cur == {("screen1", "timeToContact"): ["June 1"], ("screen2", "production"): ["June 2"]}
    empty = series(spark, [])
    store.replace(db.pack_series(empty, keys(spark, [("screen1", "timeToContact")])))
    cur = {(r["screen"], r["metric"]): r["labels"] for r in store.current().collect()}
    assert cur[("screen1", "timeToContact")] == []


def test_failed_result_keeps_previous_series(spark):
    store = db.DashboardStore(spark, scratch_dir(spark, "test-store"))
    good = series(spark, [("screen2", "production", 1, "June 1", 5.0)])
    store.replace(db.pack_series(good, keys(spark, [("screen2", "production")])))
    bad = spark.createDataFrame([("screen2", "production", 1, "June 2", "not a number")],
                                "screen string, metric string, ord int, label string, value string")
    bad = bad.withColumn("value", F.col("value").cast("double"))  # fails under ANSI casts
    with pytest.raises(Exception):
        store.replace(db.pack_series(bad, keys(spark, [("screen2", "production")])))
    assert [r["labels"] for r in store.current().collect()] == [["June 1"]]


def test_document_shape(spark):
    store = db.DashboardStore(spark, scratch_dir(spark, "test-store"))
    s = series(spark, [("screen1", "timeToContact", 1, "June 1", 2.0), ("screen4", "spd", 1, "SPD", None)])
    store.replace(db.pack_series(s, keys(spark, [("screen1", "timeToContact"), ("screen4", "spd"), ("screen4", "tpd")])))
    folder = store.write_document()
    text = [r["value"] for r in spark.read.text(folder).collect()]
    assert len(text) == 1
    assert json.loads(text[0]) == {
        "screen1": {"timeToContact": {"labels": ["June 1"], "datasets": [2.0]}},
        "screen4": {"spd": {"labels": ["SPD"], "datasets": [None]}, "tpd": {"labels": [], "datasets": []}},
    }


def test_versioned_table_ignores_uncommitted_writes(spark):
    root = scratch_dir(spark, "test-versions")
    t = VersionedTable(spark, root)
    t.commit(spark.createDataFrame([(1,)], "x int"), note="one")
    # A version whose marker was never written, as after a stopped job.
    spark.createDataFrame([(99,)], "x int").write.parquet(f"{root}/data/version=99999999T000000000000-dead")
    t.commit(spark.createDataFrame([(2,)], "x int"), note="two")
    assert [r["x"] for r in t.read_latest().collect()] == [2]
    assert sorted(r["x"] for r in t.read_all().collect()) == [1, 2]
    assert t.notes() == {"one", "two"}


def forms_df(spark, rows):
    return spark.createDataFrame(
        [(i + 1, dt.datetime(2024, 1, 1), d, p) for i, (d, p) in enumerate(rows)], schemas.APPLICATION_FORMS
    )


# Made-up form submissions for the test; the numbers are not real people.
FORMS = [
    ("Application", '{"DisplayNumber": "000123", "DateApplicationReceived": "2024-01-05 10:11:12.3"}'),
    ("Lead", '{"DisplayNumber": 123, "DateApplicationReceived": "2024-01-05"}'),
    ("Application", '{"DisplayNumber": " 0042 "}'),
    ("", '{"DisplayNumber": "1"}'),
    ("Application", "{}"),
    ("Application", '{"DisplayNumber": "1"'),
    ("Application", None),
    (None, '{"DisplayNumber": "1"}'),
    ("Application", '{"DateApplicationReceived": "2024-02-30 10:11:12.3"}'),
]


def test_form_records_and_rejections(spark):
    split = ingest.form_records(forms_df(spark, FORMS))
    saved = {r["form_id"]: (r["display_number"], r["received_at"]) for r in split.loaded.collect()}
    assert saved == {
        1: ("000123", dt.datetime(2024, 1, 5, 10, 11, 12, 300000)),
        2: ("123", None),
        3: (" 0042 ", None),
        9: (None, None),
    }
    assert sorted(r["form_id"] for r in split.quarantined.collect()) == [4, 5, 6, 7, 8]
    assert all(r["reason"] for r in split.quarantined.collect())


def test_form_save_rerun_saves_nothing_twice(spark):
    forms = forms_df(spark, FORMS)
    rec, quar = scratch_dir(spark, "test-records"), scratch_dir(spark, "test-quarantine")
    ingest.form_record_save(forms, rec, quar)
    again = ingest.form_record_save(forms, rec, quar)
    assert sorted(r["form_id"] for r in again.collect()) == [1, 2, 3, 9]
    assert VersionedTable(spark, quar).read_all().count() == 5


def test_append_rows_binds_by_name_and_keeps_nulls(spark):
    target = scratch_dir(spark, "test-append")
    spark.createDataFrame([(1, "a", None)], "form_id bigint, display_number string, received_at timestamp_ntz") \
        .write.parquet(target)
    rows = spark.createDataFrame([("b", 2, "x"), (None, 3, "y"), ("b", 2, "x")],
                                 "display_number string, form_id int, extra string")
    writers.append_rows(rows, target, ["form_id", "display_number"], fmt="parquet")
    got = sorted((r["form_id"], r["display_number"], r["received_at"])
                 for r in writers.read_target(spark, target, fmt="parquet").collect())
    assert got == [(1, "a", None), (2, "b", None), (2, "b", None), (3, None, None)]


def test_append_rows_rejects_bad_arguments(spark):
    target = scratch_dir(spark, "test-append")
    spark.createDataFrame([(1,)], "form_id bigint").write.parquet(target)
    rows = spark.createDataFrame([(2,)], "form_id bigint")
    with pytest.raises(ValueError):
        writers.append_rows(rows, "", ["form_id"], fmt="parquet")
    with pytest.raises(ValueError):
        writers.append_rows(rows, target, ["nope"], fmt="parquet")
    assert writers.read_target(spark, target, fmt="parquet").count() == 1


def test_clear_table_keeps_schema(spark):
    name = f"lw_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir(spark, 'test-db')}'")
    spark.createDataFrame([(1, "a")], "form_id bigint, payload string").write.saveAsTable(f"{name}.forms")
    cleared = writers.clear_table(spark, f"{name}.forms")
    assert cleared.count() == 0
    assert cleared.schema.simpleString() == "struct<form_id:bigint,payload:string>"
    with pytest.raises(ValueError):
        writers.clear_table(spark, " ")


def events_df(spark, rows):
    """rows: (history_id, loan_id, ts text or None, status)."""
    return spark.createDataFrame(
        [(h, l, dt.datetime.fromisoformat(t) if t else None, s, Decimal("1.00"), Decimal("2.00"), None)
         for h, l, t, s in rows],
        schemas.LOAN_EVENTS,
    )


def test_loan_state_upsert_keeps_latest_and_is_idempotent(spark):
    state = LoanStateTable(spark, scratch_dir(spark, "test-state"), buckets=4)
    b1 = events_df(spark, [(1, 1, "2024-01-01 00:00:00", "New Loan"), (2, 2, "2024-01-02 00:00:00", "New Loan")])
    b2 = events_df(spark, [(3, 1, "2024-02-01 00:00:00", "Paid Off"), (4, 2, "2023-12-01 00:00:00", "Old"),
                           (5, 3, None, "Undated"), (6, 2, "2024-01-02 00:00:00", "Tie")])
    assert state.merge(b1, "b1")
    assert state.merge(b2, "b2")
    assert not state.merge(b2, "b2")
    got = {r["loan_id"]: (r["history_id"], r["loan_status"]) for r in state.current().collect()}
    assert got == {1: (3, "Paid Off"), 2: (6, "Tie")}


def test_dashboard_over_empty_tables(spark):
    from lendwatch.sources.tables import Relations

    def empty(schema):
        return spark.createDataFrame([], schema)

    rel = Relations(
        calls=empty(schemas.CALL_RECORDS), agent_intervals=empty(schemas.AGENT_INTERVALS),
        borrowers=empty(schemas.BORROWERS), loans=empty(schemas.LOAN_ACCOUNTS),
        loan_events=empty(schemas.LOAN_EVENTS), payments=empty(schemas.LOAN_PAYMENTS),
    )
    got = {(r["metric"], r["ord"]): r["value"] for r in db.dashboard_series(rel, "2024-06-30").collect()}
    expected = {("newcustomers", 1): 0.0, ("newcustomers_st01", 1): 0.0, ("newcustomers_st02", 1): 0.0,
                ("returned_percent", 1): None, ("charged_off_percent", 1): None, ("fpd", 1): 0.0,
                ("spd", 1): None, ("tpd", 1): None}
    expected.update({("number_of_loans_past_due", i): 0.0 for i in range(1, 5)})
    expected.update({("dollars_in_past_due", i): None for i in range(1, 5)})
    assert got == expected
