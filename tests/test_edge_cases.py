"""Hand-worked cases: window bounds, ties, NULLs and empty input, built from
small rows with reporting date 2022-03-19 (window of 91 days opens
2021-12-19)."""

import datetime as dt
from decimal import Decimal

import pytest

from lendwatch.operators import call_center as cc
from lendwatch.operators import payments as pay
from lendwatch.operators import portfolio as pf
from lendwatch.sources import schemas

AS_OF = "2022-03-19"


def ts(text):
    return dt.datetime.fromisoformat(text)


def payments_df(spark, rows):
    """rows: (loan_id, 'yyyy-mm-dd', status, is_debit)."""
    data = [
        (i + 1, loan, ts(day + " 00:00:00"), status, debit, Decimal("10.00"), "ACH", None)
        for i, (loan, day, status, debit) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.LOAN_PAYMENTS)


def one_value(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


# One loan's payments per case, and the expected first, second and third
# payment defaults.
PAYMENT_CASES = {
    "a_sum_over_no_rows_is_null": ([("2022-01-05", "Rejected", 1)], 1, None, None),
    "b_later_failure_counts": (
        [("2022-01-05", "Checked", 1), ("2022-01-19", "Checked", 1), ("2022-02-02", "Rejected", 1)], 0, 1, 1),
    "c_once_per_status": (
        [("2022-01-05", "Checked", 1), ("2022-01-19", "Rejected", 1), ("2022-02-02", "None", 1)], 0, 2, 1),
    "d_ties_share_first_position": (
        [("2022-01-05", "Checked", 1), ("2022-01-05", "Rejected", 1), ("2022-01-05", "None", 1)], 1, None, None),
    "e_positions_use_all_history": ([("2021-06-01", "Rejected", 1), ("2022-01-19", "Rejected", 1)], 0, 1, None),
    "f_window_tests_group_start": (
        [("2021-06-01", "Checked", 1), ("2021-07-01", "Rejected", 1), ("2022-02-02", "Rejected", 1)], 0, None, 1),
    "g_null_status_never_defaults": ([("2022-01-05", None, 1), ("2022-01-19", None, 1)], 0, 0, None),
    "h_credits_ignored_pending_defaults": (
        [("2022-01-01", "Rejected", 0), ("2022-01-05", "Checked", 1), ("2022-01-19", "Pending", 1)], 0, 1, None),
}


@pytest.mark.parametrize("case", sorted(PAYMENT_CASES))
def test_payment_default_cases(spark, case):
    rows, fpd, spd, tpd = PAYMENT_CASES[case]
    p = payments_df(spark, [(7, *r) for r in rows])
    assert one_value(pay.first_payment_default(p, AS_OF), "loans") == fpd
    assert one_value(pay.second_payment_default(p, AS_OF), "defaults") == spd
    assert one_value(pay.third_payment_default(p, AS_OF), "defaults") == tpd


def test_payment_defaults_add_over_loans_and_ignore_partitioning(spark):
    rows = []
    for loan, case in enumerate(sorted(PAYMENT_CASES), start=1):
        rows += [(loan, *r) for r in PAYMENT_CASES[case][0]]
    p = payments_df(spark, rows)
    fpd = sum(c[1] for c in PAYMENT_CASES.values())
    spd = sum(c[2] or 0 for c in PAYMENT_CASES.values())
    tpd = sum(c[3] or 0 for c in PAYMENT_CASES.values())
    for df in (p, p.repartition(5), p.repartition(3, "effective_ts")):
        assert one_value(pay.first_payment_default(df, AS_OF), "loans") == fpd
        assert one_value(pay.second_payment_default(df, AS_OF), "defaults") == spd
        assert one_value(pay.third_payment_default(df, AS_OF), "defaults") == tpd


def test_payment_positions_share_ties(spark):
    p = payments_df(
        spark,
        [(1, "2022-01-05", "Checked", 1), (1, "2022-01-05", "Rejected", 1), (1, "2022-02-05", "None", 1),
         (1, "2022-01-01", "Checked", 0), (2, "2022-03-01", None, 1), (2, "2022-01-01", "Checked", None)],
    )
    got = {r["payment_id"]: r["position"] for r in pay.payment_positions(p).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 5: 1}


def calls_df(spark, rows):
    """rows: (call_ts text, campaign, peer, params)."""
    data = [
        (i + 1, ts(t), camp, peer, params, 30, "ANSWERED", "+15550000000")
        for i, (t, camp, peer, params) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.CALL_RECORDS)


def test_contact_time_values_and_coercion(spark):
    waits = ["4", "12", "x", "", "8"]
    c = calls_df(spark, [("2022-03-15 10:00:00", "LOANS<-", "agt_1", f"id=1:user=2:wait={w}") for w in waits])
    rows = cc.time_to_contact(c, AS_OF).collect()
    assert [(r["label"], r["avg_wait"]) for r in rows] == [("March 15", 3.0)]


def test_contact_time_last_field_stands_in_and_half_even(spark):
    c = calls_df(
        spark,
        [
            ("2022-03-14 10:00:00", "LOANS<-", "agt_1", "a=1:b=7"),
            ("2022-03-15 10:00:00", "loanpredictive<-  ", "agt_1", "id=1:u=2:wait=2"),
            ("2022-03-15 11:00:00", "LOANS<-", "agt_2 ", "id=1:u=2:wait=3"),
            ("2022-03-15 12:00:00", " LOANS<-", "agt_2", "id=1:u=2:wait=9"),
            ("2022-03-15 13:00:00", "LOANS<-", "POWERDIALER ", "id=1:u=2:wait=9"),
            ("2022-03-15 14:00:00", "LOANS<-", None, "id=1:u=2:wait=9"),
        ],
    )
    got = {r["label"]: r["avg_wait"] for r in cc.time_to_contact(c, AS_OF).collect()}
    assert got == {"March 14": 7.0, "March 15": 2.0}


def test_contact_time_window_ends_at_midnight(spark):
    c = calls_df(
        spark,
        [
            ("2022-03-19 00:00:00", "LOANS<-", "agt_1", "id=1:u=2:wait=4"),
            ("2022-03-19 00:00:01", "LOANS<-", "agt_1", "id=1:u=2:wait=8"),
            ("2022-03-12 00:00:00", "LOANS<-", "agt_1", "id=1:u=2:wait=6"),
            ("2022-03-11 23:59:59", "LOANS<-", "agt_1", "id=1:u=2:wait=6"),
        ],
    )
    got = {r["call_date"].isoformat(): r["avg_wait"] for r in cc.time_to_contact(c, AS_OF).collect()}
    assert got == {"2022-03-19": 4.0, "2022-03-12": 6.0}


def test_wait_text_uses_every_colon_and_unicode(spark):
    c = calls_df(
        spark,
        [
            ("2022-03-15 10:00:00", "LOANS<-", "agt_1", "id=1:note=a:b:wait=5"),
            ("2022-03-15 10:00:00", "LOANS<-", "agt_1", "id=1:u=2:wait=é"),
            ("2022-03-15 10:00:00", "LOANS<-", "agt_1", "id=1:u=2:5"),
            ("2022-03-15 10:00:00", "LOANS<-", "agt_1", None),
        ],
    )
    got = [(r["wait_text"], r["wait_value"]) for r in cc.call_wait_values(c).orderBy("call_id").collect()]
    assert got == [("b", 0.0), ("é", 0.0), ("5", 5.0), (None, None)]


def intervals_df(spark, rows):
    data = [("agt_1" if len(r) == 2 else r[2], ts("2022-03-15 10:00:00"), r[0] if isinstance(r[0], str) else _json(r), 900)
            for r in rows]
    return spark.createDataFrame(data, schemas.AGENT_INTERVALS)


def _json(r):
    logged, occ = r[0], r[1]
    parts = [f'"logged": {logged}']
    if occ is not None:
        parts.append(f'"occupation": {occ}')
    return "{" + ", ".join(parts) + "}"


def test_productivity_caps_each_interval(spark):
    i = intervals_df(spark, [(1000, 950), (900, None), (0, 500)])
    assert [(r["production"], r["rank"]) for r in cc.agent_productivity(i, AS_OF).collect()] == [(50.0, 1)]


def test_productivity_above_100_and_zero_without_occupation(spark):
    i = intervals_df(spark, [(100, 300, "agt_a"), (100, None, "agt_b"), (100, 50, "agt_c"), (100, 50, "agt_d")])
    got = [(r["agent"], r["production"], r["rank"]) for r in cc.agent_productivity(i, AS_OF).orderBy("rank").collect()]
    assert got == [("agt_a", 300.0, 1), ("agt_c", 50.0, 2), ("agt_d", 50.0, 3), ("agt_b", 0.0, 4)]


def test_interval_json_quoted_numbers_and_unreadable_text(spark):
    texts = ['{"logged": "900", "occupation": 950.0}', '{"logged": 120, "occupation": null}',
             '{"logged": 900, "occupation": 12', "", None, '{"logged": "abc"}']
    data = [("agt_1", ts("2022-03-15 10:00:00"), t, 900) for t in texts]
    df = spark.createDataFrame(data, schemas.AGENT_INTERVALS)
    got = [(r["logged"], r["occupation"], r["occupation_capped"]) for r in cc.agent_interval_values(df).collect()]
    assert got == [(900.0, 950.0, 900.0), (120.0, None, None), (None, None, None), (None, None, None),
                   (None, None, None), (None, None, None)]


def loans_df(spark, rows):
    """rows: dicts with any of the loan columns; the rest default."""
    base = dict(loan_number="0000000001", client_id=1, store_name=" ST01-LeadBuy-ELW", loan_status="New Loan",
                origination_ts=ts("2022-01-01 10:00:00"), effective_ts=None, collection_start_ts=None,
                principal=Decimal("100.00"))
    data = []
    for i, r in enumerate(rows):
        row = {**base, **r}
        data.append((i + 1, row["loan_number"], row["client_id"], row["store_name"], row["loan_status"],
                     row["origination_ts"], row["effective_ts"], row["collection_start_ts"], row["principal"]))
    return spark.createDataFrame(data, schemas.LOAN_ACCOUNTS)


def test_production_orders_by_day_of_month(spark):
    l = loans_df(spark, [{"origination_ts": ts("2022-03-31 10:00:00")}, {"origination_ts": ts("2022-04-01 09:00:00")}])
    got = [r["label"] for r in pf.loan_production(l, "2022-04-02").orderBy("ord").collect()]
    assert got == ["April 1", "March 31"]


def test_outstanding_window_ends_at_last_minute(spark):
    l = loans_df(spark, [{"effective_ts": ts("2022-03-18 23:59:30")}, {"effective_ts": ts("2022-03-19 23:59:30")},
                         {"effective_ts": ts("2022-03-18 10:00:00"), "loan_status": "Paid Off"}])
    got = [(r["eff_date"].isoformat(), r["loans"]) for r in pf.loans_outstanding(l, AS_OF).collect()]
    assert got == [("2022-03-18", 1)]


def borrowers_df(spark, rows):
    data = [(cid, "000000001", created, "TX", None, "web") for cid, created in rows]
    return spark.createDataFrame(data, schemas.BORROWERS)


def test_store_counts_loans_and_respects_leading_space(spark):
    b = borrowers_df(spark, [(1, ts("2022-03-01 00:00:00")), (2, ts("2021-01-01 00:00:00"))])
    l = loans_df(spark, [{"client_id": 1}, {"client_id": 1}, {"client_id": 1, "store_name": " st01-leadbuy-elw  "},
                         {"client_id": 1, "store_name": "ST01-LeadBuy-ELW"}, {"client_id": 2}, {"client_id": None}])
    assert one_value(pf.new_customers_st01(l, b, AS_OF), "loans") == 3
    assert one_value(pf.new_customers_st02(l, b, AS_OF), "loans") == 0
    assert one_value(pf.new_customers(b, AS_OF), "customers") == 1


def test_past_due_horizons(spark):
    as_of = dt.date(2022, 3, 19)
    starts = [as_of - dt.timedelta(days=5), as_of - dt.timedelta(days=45), as_of - dt.timedelta(days=120),
              as_of + dt.timedelta(days=1)]
    l = loans_df(spark, [{"collection_start_ts": dt.datetime.combine(s, dt.time())} for s in starts] + [{}])
    got = [r["loans"] for r in pf.loans_past_due(l, AS_OF).orderBy("horizon").collect()]
    assert got == [1, 1, 2, 3]


def test_dollars_past_due_adds_every_history_row(spark):
    start = dt.datetime(2022, 2, 2)  # 45 days before the reporting date
    l = loans_df(spark, [{"collection_start_ts": start}])
    h = spark.createDataFrame(
        [(1, 1, ts("2021-01-01 00:00:00"), "New Loan", Decimal("1"), Decimal("100.00"), None),
         (2, 1, None, None, None, Decimal("80.00"), None),
         (3, 1, None, None, None, None, None)],
        schemas.LOAN_EVENTS,
    )
    got = [r["total"] for r in pf.dollars_past_due(h, l, AS_OF).orderBy("horizon").collect()]
    assert got == [None, None, Decimal("180.00"), Decimal("180.00")]


def test_returned_and_charged_off_percent(spark):
    p = payments_df(spark, [(1, "2022-03-01", s, 1) for s in ("Checked", "Rejected", "None", "Pending")]
                    + [(1, "2022-03-01", None, 0)])
    assert one_value(pay.returned_percent(p, AS_OF), "percent") == 66
    cs = ts("2022-03-01 00:00:00")
    l = loans_df(spark, [{"loan_status": s, "collection_start_ts": cs}
                         for s in ("Charged Off", "Returned Item Pending Paid Off", "", None, "   ")])
    assert one_value(pf.charged_off_percent(l, AS_OF), "percent") == 50


def test_percent_is_null_without_denominator(spark):
    p = payments_df(spark, [(1, "2022-03-01", "Pending", 1)])
    assert one_value(pay.returned_percent(p, AS_OF), "percent") is None
    assert one_value(pay.first_payment_default(p.limit(0), AS_OF), "loans") == 0


def test_positions_of_a_hot_loan_span_partitions(spark):
    # One loan holds most of the debit times; positions must still be 1..n.
    rows = [(1, f"2021-{m:02d}-{d:02d}", "Checked", 1) for m in range(1, 13) for d in range(1, 29)]
    rows += [(2, "2022-01-05", "Rejected", 1), (2, "2022-01-05", "Checked", 1), (3, "2022-02-01", None, 1)]
    p = payments_df(spark, rows)
    times = pay.debits(p).select("loan_id", "effective_ts").distinct()
    got = pay.dense_positions(times, "loan_id", "effective_ts", pieces=7).collect()
    hot = sorted((r["effective_ts"], r["position"]) for r in got if r["loan_id"] == 1)
    assert [pos for _, pos in hot] == list(range(1, 12 * 28 + 1))
    assert {r["loan_id"]: r["position"] for r in got if r["loan_id"] != 1} == {2: 1, 3: 1}


def test_paid_minus_returned_per_month(spark):
    p = payments_df(spark, [
        (1, "2022-01-10", "Checked", 1), (1, "2022-01-12", "Returned", 1), (1, "2022-02-01", "Rejected", 1),
        (1, "2022-03-19", "none ", 1), (1, "2022-03-19", "Checked", 1), (1, "2022-03-05", "Rejected", 0),
        (1, "2021-12-31", "Checked", 1), (1, "2022-03-20", "Checked", 1),
    ])
    got = [(r["month"].isoformat(), r["made"], r["returned"], r["net"], r["net_amount"])
           for r in pay.monthly_paid_minus_returned(p, AS_OF).orderBy("month").collect()]
    assert got == [("2022-01-01", 2, 1, 1, Decimal("10.00")), ("2022-02-01", 1, 1, 0, Decimal("0.00")),
                   ("2022-03-01", 2, 1, 1, Decimal("10.00"))]


def test_returning_customers_per_month(spark):
    def cs(day):
        return ts(day + " 00:00:00")

    l = loans_df(spark, [
        {"client_id": 1, "origination_ts": ts("2021-01-01 00:00:00")},
        {"client_id": 1, "origination_ts": ts("2021-06-01 00:00:00"), "collection_start_ts": cs("2022-02-10")},
        {"client_id": 2, "origination_ts": ts("2021-06-01 00:00:00"), "collection_start_ts": cs("2022-02-11")},
        {"client_id": 3, "origination_ts": ts("2021-06-01 00:00:00"), "collection_start_ts": cs("2022-03-01")},
        {"client_id": 3, "origination_ts": ts("2021-09-01 00:00:00"), "collection_start_ts": cs("2022-03-02")},
        {"client_id": None, "collection_start_ts": cs("2022-03-03")},
    ])
    got = [(r["month"].isoformat(), r["customers"], r["returning_customers"])
           for r in pf.return_customer_count(l, AS_OF).orderBy("month").collect()]
    assert got == [("2022-01-01", 0, 0), ("2022-02-01", 2, 1), ("2022-03-01", 1, 1)]
