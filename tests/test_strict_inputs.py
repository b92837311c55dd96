"""Inputs that only look right: number texts, trailing text after JSON,
another bucket count, a loan that holds most payments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendwatch.functions.numbers import is_json_object, json_number
from lendwatch.operators import payments as pay
from lendwatch.plans.ingest import form_date, form_rejection
from lendwatch.plans.upsert import LoanStateTable
from lendwatch.workspace import scratch_dir


def test_json_numbers_and_objects(spark):
    texts = ["900", "-1.5e2", "900d", "NaN", "0x1", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(json_number("t")).collect()] == [900.0, -150.0, None, None, None, None, None]
    texts = ['{"a":1}', "{}", '{"a":5} junk', '{"a":1},{"a":2}', '{"a":1', "[1]", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(is_json_object("t")).collect()] == [True, True, False, False, False, False, False]


def test_form_seconds_and_datatype(spark):
    rows = spark.createDataFrame([("2024-01-02 10:59:60.0", " ", '{"a":1}'), ("2024-01-02 10:59:59.5", "", '{"a":1}')], "t string, datatype string, payload string")
    got = rows.select(form_date(F.col("t")), form_rejection(rows)).collect()
    assert got[0][0] is None and got[0][1] is None
    assert got[1][0] == dt.datetime(2024, 1, 2, 10, 59, 59, 500000) and got[1][1] == "missing datatype"


def test_loan_state_keeps_its_bucket_count(spark):
    root = scratch_dir(spark, "state")
    schema = (
        "loan_id bigint, history_id bigint, effective_ts timestamp_ntz, loan_status string, "
        "outstanding_principal decimal(18,2), outstanding_total decimal(18,2)"
    )
    at = dt.datetime(2024, 1, 1)
    LoanStateTable(spark, root, buckets=4).merge(spark.createDataFrame([(i, i, at, "Open", None, None) for i in range(40)], schema), "a")
    with pytest.raises(ValueError):
        LoanStateTable(spark, root, buckets=16)
    state = LoanStateTable(spark, root)
    state.merge(spark.createDataFrame([(1, 99, at, "Closed", None, None)], schema), "b")
    rows = {r["loan_id"]: r["loan_status"] for r in state.current().collect()}
    assert len(rows) == state.current().count() == 40 and rows[1] == "Closed"


def test_default_groups_of_a_loan_with_most_payments(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [(k, 1, start + dt.timedelta(hours=k // 2), 1, ["Checked", "Rejected", None][k % 3]) for k in range(3000)]
    rows += [(9000 + k, 2 + k, start, 1, "Rejected") for k in range(5)]
    df = spark.createDataFrame(rows, "payment_id long, loan_id long, effective_ts timestamp_ntz, is_debit int, payment_status string")
    got = {(r["loan_id"], r["status"]): (r["t_after_first"], r["t_after_second"]) for r in pay.default_groups(df).collect()}
    times = sorted({r[2] for r in rows[:3000]})
    expected = {}
    for status in ("Checked", "Rejected", None):
        own = sorted(r[2] for r in rows[:3000] if r[4] == status)
        expected[1, status and status.lower()] = tuple(next(t for t in own if t > times[k]) for k in (0, 1))
    assert got == expected
