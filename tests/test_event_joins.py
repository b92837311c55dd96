"""Joins in time against plain Python, with one key that holds most rows, and
reports whose rows SQL doesn't fix."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lendwatch import reports
from lendwatch.operators import collecting, history, lead_quality
from lendwatch.operators.timeline import with_nearest_event

START = dt.datetime(2024, 1, 1)


def _times(draw, n):
    """Mostly key 1, times that often tie, some missing."""
    out = []
    for i in range(n):
        key = draw.choice([1, 1, 1, 1, draw.randrange(20), None])
        at = draw.choice([START + dt.timedelta(hours=draw.randrange(2000)), START + dt.timedelta(days=draw.randrange(5)), None])
        out.append((i, key, at))
    return out


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("same_time", [False, True])
def test_nearest_event(spark, later, same_time):
    draw = random.Random(later * 2 + same_time)
    rows, events = _times(draw, 1500), _times(draw, 700)
    table = spark.createDataFrame(rows, "event int, k int, at timestamp_ntz")  # a clashing column name
    times = spark.createDataFrame(events, "id int, k int, ts timestamp_ntz").select("k", F.struct("ts", "id").alias("event"))
    got = {r["event"]: r["found"] and tuple(r["found"]) for r in with_nearest_event(table, times, "k", "at", "found", later, same_time).collect()}

    def nearest(key, at):
        if key is None or at is None:
            return None
        known = [(ts, i) for i, k, ts in events if k == key and ts is not None]
        if later:
            return min([e for e in known if e[0] > at or (same_time and e[0] == at)], default=None)
        return max([e for e in known if e[0] < at or (same_time and e[0] == at)], default=None)

    assert got == {i: nearest(k, at) for i, k, at in rows}


def test_no_events(spark):
    table = spark.createDataFrame([(1, START)], "k int, at timestamp_ntz")
    none = spark.createDataFrame([], "k int, event struct<ts: timestamp_ntz>")
    assert [r["e"] for r in with_nearest_event(table, none, "k", "at", "e").collect()] == [None]
    assert with_nearest_event(table.limit(0), none, "k", "at", "e").count() == 0


def test_call_limits_of_a_loan_that_is_called_all_the_time(spark):
    draw = random.Random(2)
    rows = [(i, START + dt.timedelta(minutes=draw.randrange(60_000)), "collections<- ", "a", f"id={draw.choice(['7', '7', '7', '8'])}:x", 5, draw.choice(["ANSWERED", "BUSY"]), "") for i in range(900)]
    calls = spark.createDataFrame(rows + rows[:50], "call_id long, call_ts timestamp_ntz, campaign string, peer_account string, params string, duration_s int, disposition string, caller_number string")
    loans = spark.createDataFrame([(70, "7"), (80, "8")], "loan_id long, loan_number string")
    got = {(r[0], r[1]): (r[3], r[4]) for r in collecting.call_limit_breaches(calls, loans, most=7, days=3).collect()}
    want = {}
    for i, ts, _, _, params, *_ in rows:
        near = [r for r in rows if r[4] == params and ts - dt.timedelta(days=3) < r[1] <= ts]
        talk = max((r[1] for r in near if r[1] < ts and r[6] == "ANSWERED"), default=None)
        if len(near) > 7 or talk:
            want[(70 if "7" in params else 80, i)] = (len(near), talk)
    assert got == want


def test_balances_of_each_day_without_loans(spark):
    none = spark.createDataFrame([], "history_id long, loan_id long, effective_ts timestamp_ntz, loan_status string, outstanding_principal decimal(18,2), outstanding_total decimal(18,2), memo string")
    one = spark.createDataFrame([(1, 1, START, "New Loan", 5, 5, None)], none.schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ").replace("decimal(18,2)", "int"))
    for table, as_of in ((none, "2024-06-30"), (one, "1990-01-01")):
        got = history.outstanding_principal_as_of(table, as_of).collect()
        assert len(got) == 8 and {(r["loans"], r["principal"]) for r in got} == {(0, None)}


def test_risk_is_right_on_average(spark, data_root):
    tables = f"{data_root}/sf0.1"
    risk = reports.first_payment_risk(spark, tables)
    loans = spark.read.parquet(f"{tables}/loan_accounts.parquet").select("loan_id", "client_id", F.lower(F.rtrim("store_name")).alias("store"))
    source = spark.read.parquet(f"{tables}/borrowers.parquet").select("client_id", F.lower(F.rtrim("source")).alias("source"))
    known = risk.join(loans, "loan_id").join(source, "client_id", "left")
    share = [F.count("defaulted").alias("n"), F.avg(F.when(F.col("defaulted").isNotNull(), F.col("risk"))).alias("risk"), F.avg(F.col("defaulted").cast("int")).alias("share")]
    total = known.agg(*share).first()
    assert total["n"] > 1000 and abs(total["risk"] - total["share"]) < 0.01
    for column in ("store", "source"):
        groups = known.groupBy(column).agg(*share).where("n >= 1000").collect()
        assert groups and all(abs(g["risk"] - g["share"]) < 0.03 for g in groups)
    assert risk.where("risk is null or risk < 0 or risk > 1").isEmpty()


def test_risk_without_decided_loans(spark, data_root):
    loans, borrowers, payments = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("loan_accounts", "borrowers", "loan_payments"))
    risk = lead_quality.first_payment_risk(loans, borrowers, payments.limit(0))
    assert {r["risk"] for r in risk.collect()} == {0.5}


def test_checks_of_a_backfill(spark, data_root):
    from lendwatch.plans.dashboard import history_checks

    series = reports.dashboard_series(spark, f"{data_root}/sf0.001").withColumn("as_of", F.lit("2024-06-30").cast("date"))
    broken = series.withColumn("value", F.when(F.col("metric") == "returned_percent", 101.0).otherwise(F.col("value")))
    dates = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 6, 29),)], "as_of date")
    verdict = {(r["as_of"].day, r["check"]): (r["points"], r["passed"]) for r in history_checks(broken, dates).collect()}
    assert len(verdict) == 12
    assert verdict[30, "percents_in_range"] == (2, False) and verdict[30, "past_due_counts_grow"] == (4, True)
    assert verdict[29, "single_rows"] == (0, False) and verdict[29, "counts_not_negative"] == (0, True)
