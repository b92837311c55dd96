"""Column helpers, JSON record saving and a streaming restart, on small rows
built here."""

import datetime as dt
import os
from decimal import Decimal


from lendwatch.functions import day_label, param_field, percent_trunc, trailing_window
from lendwatch.sources import schemas, writers
from lendwatch.sources.versioned import VersionedTable
from lendwatch.streaming import jobs
from lendwatch.streaming.dashboard import IncrementalDashboard
from lendwatch.workspace import scratch_dir


def test_day_label_in_english_and_other_languages(spark):
    df = spark.createDataFrame([(dt.date(2022, 3, 14),), (dt.date(2022, 12, 1),)], "d date")
    spanish = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre",
               "octubre", "noviembre", "diciembre"]
    got = df.select(day_label("d").alias("en"), day_label("d", spanish).alias("es")).collect()
    assert [(r["en"], r["es"]) for r in got] == [("March 14", "marzo 14"), ("December 1", "diciembre 1")]


def test_param_field_and_window_bounds(spark):
    df = spark.createDataFrame([("id=7:w=1",), ("a:b=2:c=3=4",), ("",), (None,)], "p string")
    got = [tuple(r) for r in df.select(param_field("p", 1), param_field("p", 3)).collect()]
    assert got == [("7", "1"), ("a", "4"), ("", ""), (None, None)]
    ts = spark.createDataFrame(
        [(dt.datetime(2022, 3, 12, 0, 0),), (dt.datetime(2022, 3, 19, 23, 59, 59),),
         (dt.datetime(2022, 3, 19, 23, 59, 59, 500000),), (dt.datetime(2022, 3, 11, 23, 59, 59),)],
        "t timestamp_ntz",
    )
    kept = [r["t"] for r in ts.where(trailing_window("t", "2022-03-19", 7)).collect()]
    assert kept == [dt.datetime(2022, 3, 12, 0, 0), dt.datetime(2022, 3, 19, 23, 59, 59)]


def test_percent_truncates_and_guards_zero(spark):
    df = spark.createDataFrame([(2, 3), (1, 0), (3, 3), (0, 5)], "a long, b long")
    assert [r[0] for r in df.select(percent_trunc("a", "b")).collect()] == [66, None, 100, 0]


def test_save_json_records_binds_keys_by_name(spark):
    target = scratch_dir(spark, "test-json-records")
    spark.createDataFrame([], "form_id bigint, display_number string").write.parquet(target)
    # Made-up form record text for the test.
    records = spark.createDataFrame(
        [('{"display_number": "0007", "form_id": 1}',), ('{"form_id": 2}',)], "j string"
    )
    writers.save_json_records(records, "j", target, fmt="parquet")
    got = sorted(tuple(r) for r in writers.read_target(spark, target, fmt="parquet").collect())
    assert got == [(1, "0007"), (2, None)]


def _payments(spark, rows):
    return spark.createDataFrame(
        [(i + 1, 1, dt.datetime.fromisoformat(t) if t else None, s, 1, Decimal("1.00"), "ACH", None)
         for i, (t, s) in enumerate(rows)],
        schemas.LOAN_PAYMENTS,
    )


def test_returns_stream_survives_restart_and_late_rows(spark):
    src = scratch_dir(spark, "test-stream-src")
    sink, checkpoint = scratch_dir(spark, "test-stream-sink"), scratch_dir(spark, "test-stream-ck")
    first = [("2024-03-01 00:00:00", "Checked"), ("2024-03-01 00:00:00", "Rejected"), ("2024-03-02 00:00:00", "None")]
    later = [("2024-01-01 00:00:00", "Rejected"), ("2024-03-01 00:00:00", "Checked"), (None, "Rejected"),
             ("2024-03-02 00:00:00", "Pending")]
    _payments(spark, first).coalesce(1).write.parquet(os.path.join(src, "a"))
    jobs.start_payment_returns(spark, f"{src}/*", sink, checkpoint).awaitTermination()
    _payments(spark, later).coalesce(1).write.parquet(os.path.join(src, "b"))
    jobs.start_payment_returns(spark, f"{src}/*", sink, checkpoint).awaitTermination()
    jobs.start_payment_returns(spark, f"{src}/*", sink, checkpoint).awaitTermination()  # nothing new
    got = {r["eff_date"].isoformat(): (r["settled"], r["returned"], r["percent"])
           for r in jobs.current_rows(spark, sink, ["eff_date"]).collect()}
    assert got == {"2024-01-01": (1, 1, 100), "2024-03-01": (3, 1, 33), "2024-03-02": (1, 1, 100)}


def _loans(spark, rows):
    return spark.createDataFrame(
        [(i, f"{i:010d}", i, "ST01", "Open", dt.datetime.fromisoformat(t), None, None, Decimal("100.00")) for i, t in rows],
        schemas.LOAN_ACCOUNTS,
    )


def test_loan_stream_counts_each_loan_once_without_broadcasts(spark):
    root = scratch_dir(spark, "test-loan-stream")
    files = [[(1, "2024-03-01 10:00:00"), (2, "2024-03-02 10:00:00")],
             [(1, "2024-03-01 10:00:00"), (3, "2024-03-01 12:00:00")], [(2, "2024-03-02 10:00:00")]]
    for i, rows in enumerate(files):
        _loans(spark, rows).coalesce(1).write.parquet(f"{root}/src/part-{i}")
        jobs.start_loan_production(spark, f"{root}/src/*", f"{root}/sink", f"{root}/ck").awaitTermination()
    got = {r["orig_date"].isoformat(): r["loans"] for r in jobs.current_rows(spark, f"{root}/sink", ["orig_date"]).collect()}
    assert got == {"2024-03-01": 2, "2024-03-02": 1}
    landed = VersionedTable(spark, f"{root}/sink-loans")
    plans = [landed.read_all(), jobs.TakenKeys(landed, "loan_id", "orig_date").unseen(landed.read_all())]
    assert not any("Broadcast" in p._jdf.queryExecution().executedPlan().toString() for p in plans)


def _calls(spark, rows):
    # Made-up calls for the test.
    return spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(t), "LOANS<-", "agent7", f"id=1:a=2:w={w}", 60, "Answered", "5550100") for i, t, w in rows],
        schemas.CALL_RECORDS,
    )


CALL_FILES = [
    [(1, "2024-03-01 10:00:00", 2), (2, "2024-03-02 10:00:00", 4)],
    [(1, "2024-03-01 10:00:00", 2), (3, "2024-03-01 12:00:00", 5)],
]


def test_call_load_takes_repeated_deliveries_once_without_broadcasts(spark):
    root = scratch_dir(spark, "test-call-load")
    for i, rows in enumerate(CALL_FILES):
        _calls(spark, rows).coalesce(1).write.parquet(f"{root}/src/part-{i}")
        jobs.start_calls_load(spark, f"{root}/src/*", f"{root}/table", f"{root}/ck").awaitTermination()
    loaded = jobs.loaded_calls(spark, f"{root}/table")
    assert sorted(r["call_id"] for r in loaded.collect()) == [1, 2, 3]
    assert "Broadcast" not in loaded._jdf.queryExecution().executedPlan().toString()


def test_contact_time_stream_adds_up_batches_without_state(spark):
    root = scratch_dir(spark, "test-contact-stream")
    for i, rows in enumerate(CALL_FILES):
        _calls(spark, rows).coalesce(1).write.parquet(f"{root}/src/part-{i}")
        query = jobs.start_time_to_contact(spark, f"{root}/src/*", f"{root}/sink", f"{root}/ck")
        query.awaitTermination()
        assert all(p["stateOperators"] == [] for p in query.recentProgress)
    got = {r["call_date"].isoformat(): (r["calls"], r["avg_wait"])
           for r in jobs.current_rows(spark, f"{root}/sink", ["call_date"]).collect()}
    assert got == {"2024-03-01": (3, 3.0), "2024-03-02": (1, 4.0)}


def test_productivity_stream_adds_up_batches_without_state(spark):
    root = scratch_dir(spark, "test-productivity-stream")
    day = dt.datetime(2024, 3, 1, 9)
    for i, (logged, busy) in enumerate([(900, 450), (300, 300)]):
        # Made-up interval statistics for the test.
        stats = f'{{"logged": {logged}, "occupation": {busy}, "state": "ok"}}'
        rows = spark.createDataFrame([("agent7", day, stats, 900)], schemas.AGENT_INTERVALS)
        rows.coalesce(1).write.parquet(f"{root}/src/part-{i}")
        query = jobs.start_agent_productivity(spark, f"{root}/src/*", f"{root}/sink", f"{root}/ck")
        query.awaitTermination()
        assert all(p["stateOperators"] == [] for p in query.recentProgress)
    got = jobs.current_rows(spark, f"{root}/sink", ["agent", "stat_date"]).collect()
    assert [(r["intervals"], r["production"]) for r in got] == [(2, 62.0)]


def test_interval_json_is_parsed_once_per_row(spark):
    stats = '{"logged": 900, "occupation": 450}'  # made up for the test
    rows = spark.createDataFrame([("agent7", dt.datetime(2024, 3, 1, 9), stats, 900)], schemas.AGENT_INTERVALS)
    plan = jobs.productivity_totals(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_stream_batches_are_limited_by_size(spark, monkeypatch):
    root = scratch_dir(spark, "test-batch-size")
    for i in range(3):
        _calls(spark, [(i, "2024-03-01 10:00:00", 2)]).coalesce(1).write.parquet(f"{root}/src/part-{i}")
    epochs = {}
    for limit in (jobs.BATCH_BYTES, 1):
        monkeypatch.setattr(jobs, "BATCH_BYTES", limit)
        sink = f"{root}/sink-{limit}"
        jobs.start_time_to_contact(spark, f"{root}/src/*", sink, f"{root}/ck-{limit}").awaitTermination()
        assert [r["calls"] for r in jobs.current_rows(spark, sink, ["call_date"]).collect()] == [3]
        epochs[limit] = len(VersionedTable(spark, sink).notes())
    assert list(epochs.values()) == [1, 3]


def test_dashboard_publishes_waiting_batches_together(spark):
    board = IncrementalDashboard(spark, scratch_dir(spark, "test-board"), "2024-03-02")
    land = board.on_batch("call_records")
    rounds, publish = [], board.publish
    board.publish = lambda metrics=None: (rounds.append(metrics), publish(metrics))
    with board._publishing:  # a publication is under way while four batches land
        for epoch in range(4):
            land(_calls(spark, [(epoch, "2024-03-01 10:00:00", epoch)]), epoch)
    assert [(r["metric"], r["value"]) for r in board.published().collect()] == [("timeToContact", 2.0)]
    assert len(rounds) <= 2


def test_metrics_prune_date_partitions_of_ingested_tables(spark, data_root):
    from lendwatch.operators import call_center as cc
    from lendwatch.plans import ingest
    from lendwatch.sources import read_source, table_path

    tables = os.path.join(data_root, "sf0.01")
    raw = read_source(spark, "call_records", table_path(tables, "call_records"))
    loaded = ingest.calls_ingest(raw, scratch_dir(spark, "test-calls"))
    from_raw = sorted(tuple(r) for r in cc.time_to_contact(raw).collect())
    q = cc.time_to_contact(loaded)
    assert sorted(tuple(r) for r in q.collect()) == from_raw
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "isnotnull(call_date" in plan.split("PartitionFilters")[1]


def test_read_source_from_catalog_table_casts_to_declared_schema(spark):
    import uuid

    from lendwatch.sources import read_source

    name = f"lw_src_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir(spark, 'test-src-db')}'")
    # Stored with looser types than declared: ids as int, time as text.
    spark.createDataFrame([(1, "2024-01-01 10:00:00", "Application", "{}")],
                          "form_id int, received_ts string, datatype string, payload string") \
        .write.saveAsTable(f"{name}.forms")
    df = read_source(spark, "application_forms", f"{name}.forms", fmt="table")
    assert df.schema == schemas.APPLICATION_FORMS
    assert df.first()["received_ts"] == dt.datetime(2024, 1, 1, 10, 0)


def test_run_query_binds_named_parameters(spark, data_root):
    from lendwatch import reports
    from lendwatch.operators import portfolio as pf
    from lendwatch.sources import read_source, table_path

    tables = os.path.join(data_root, "sf0.01")
    from helpers import normalise

    got = normalise(tuple(r) for r in reports.run_query(spark, tables).collect())
    loans = read_source(spark, "loan_accounts", table_path(tables, "loan_accounts"))
    window = loans.where(trailing_window("origination_ts", "2024-06-30", 7))
    want = normalise(tuple(r) for r in pf.loan_production_by_store(window).collect())
    assert got == want and sum(got.values()) > 0


def test_history_and_payment_windows_prune_ingested_dates(spark, data_root):
    from lendwatch.operators import payments as pay
    from lendwatch.operators import portfolio as pf
    from lendwatch.plans import ingest
    from lendwatch.sources import read_source, table_path

    from helpers import normalise

    tables = os.path.join(data_root, "odd")
    history = read_source(spark, "loan_events", table_path(tables, "loan_events"))
    payments = read_source(spark, "loan_payments", table_path(tables, "loan_payments"))
    hist_t = ingest.history_ingest(history, scratch_dir(spark, "test-history"))
    pay_t = ingest.payments_ingest(payments, scratch_dir(spark, "test-payments"))
    for raw, loaded, metric in ((history, hist_t, pf.dollars_outstanding), (payments, pay_t, pay.returned_percent)):
        q = metric(loaded)
        assert normalise(q.collect()) == normalise(metric(raw).collect())
        assert "isnotnull(eff_date" in q._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]
