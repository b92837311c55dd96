"""Report entry points: each reads the relations it needs from a folder of
Parquet tables and returns the report as a DataFrame.

Every function takes ``(spark, tables_dir)`` plus keyword parameters with
the dashboard's defaults, so a scheduler or a notebook can run any report by
name over any snapshot of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import DEFAULT_AS_OF
from lendwatch.operators import call_center as cc
from lendwatch.operators import collecting as col
from lendwatch.operators import history as hist
from lendwatch.operators import lead_quality as leads
from lendwatch.operators import payments as pay
from lendwatch.operators import portfolio as pf
from lendwatch.sources import read_source, table_path


def _rd(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_source(spark, name, table_path(tables_dir, name))


def _calls(spark, d):
    return _rd(spark, d, "call_records")


def _intervals(spark, d):
    return _rd(spark, d, "agent_intervals")


def _borrowers(spark, d):
    return _rd(spark, d, "borrowers")


def _loans(spark, d):
    return _rd(spark, d, "loan_accounts")


def _history(spark, d):
    return _rd(spark, d, "loan_events")


def _payments(spark, d):
    return _rd(spark, d, "loan_payments")


def _returns(spark, d):
    return _rd(spark, d, "payment_returns")


def _logins(spark, d):
    return _rd(spark, d, "agent_logins")


# Call centre ---------------------------------------------------------------


def time_to_contact(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cc.time_to_contact(_calls(spark, tables_dir), as_of)


def agent_productivity(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cc.agent_productivity(_intervals(spark, tables_dir), as_of)


def call_wait_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.call_wait_values(_calls(spark, tables_dir))


def agent_interval_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.agent_interval_values(_intervals(spark, tables_dir))


def calls_per_agent_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.calls_per_agent_day(_calls(spark, tables_dir))


def time_to_contact_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.time_to_contact_by_campaign(_calls(spark, tables_dir))


def agent_productivity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.agent_productivity_daily(_intervals(spark, tables_dir))


def approx_distinct_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.approx_distinct_callers(_calls(spark, tables_dir))


def approx_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.approx_wait_quantiles(_calls(spark, tables_dir))


def calls_with_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.calls_with_loans(_calls(spark, tables_dir), _loans(spark, tables_dir))


def first_contact_by_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.first_contact_by_loan(_calls(spark, tables_dir), _loans(spark, tables_dir))


# Loan book -----------------------------------------------------------------


def loan_production(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.loan_production(_loans(spark, tables_dir), as_of)


def loans_outstanding(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.loans_outstanding(_loans(spark, tables_dir), as_of)


def dollars_outstanding(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.dollars_outstanding(_history(spark, tables_dir), as_of)


def new_customers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.new_customers(_borrowers(spark, tables_dir), as_of)


def new_customers_st01(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.new_customers_st01(_loans(spark, tables_dir), _borrowers(spark, tables_dir), as_of)


def new_customers_st02(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.new_customers_st02(_loans(spark, tables_dir), _borrowers(spark, tables_dir), as_of)


def loans_past_due(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.loans_past_due(_loans(spark, tables_dir), as_of)


def dollars_past_due(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.dollars_past_due(_history(spark, tables_dir), _loans(spark, tables_dir), as_of)


def charged_off_percent(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.charged_off_percent(_loans(spark, tables_dir), as_of)


def charged_off_percent_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.charged_off_percent_by_month(_loans(spark, tables_dir))


def loan_production_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.loan_production_by_store(_loans(spark, tables_dir))


def new_customers_by_store(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.new_customers_by_store(_loans(spark, tables_dir), _borrowers(spark, tables_dir), as_of)


def store_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.store_name_audit(_loans(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.status_distribution(_loans(spark, tables_dir))


def client_loan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.client_loan_counts(_loans(spark, tables_dir))


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.new_customers_by_month(_borrowers(spark, tables_dir), _loans(spark, tables_dir))


def past_due_by_store(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.past_due_by_store(_loans(spark, tables_dir), as_of)


def past_due_aging_buckets(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.past_due_aging_buckets(_loans(spark, tables_dir), as_of)


def approx_customers_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.approx_customers_by_store(_loans(spark, tables_dir))


# History -------------------------------------------------------------------


def loan_latest_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return hist.loan_latest_status(_history(spark, tables_dir), as_of)


def outstanding_principal_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return hist.outstanding_principal_as_of(_history(spark, tables_dir), as_of)


def loan_events_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.loan_events_dedup(_history(spark, tables_dir))


def payments_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.payments_dedup(_payments(spark, tables_dir))


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.approx_balance_quantiles(_history(spark, tables_dir))


# Payments ------------------------------------------------------------------


def returned_percent(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pay.returned_percent(_payments(spark, tables_dir), as_of)


def first_payment_default(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pay.first_payment_default(_payments(spark, tables_dir), as_of)


def second_payment_default(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pay.second_payment_default(_payments(spark, tables_dir), as_of)


def third_payment_default(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pay.third_payment_default(_payments(spark, tables_dir), as_of)


def payment_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.payment_positions(_payments(spark, tables_dir))


def returned_percent_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.returned_percent_by_month(_payments(spark, tables_dir))


def payment_status_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.payment_status_mix_by_day(_payments(spark, tables_dir))


def loan_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.loan_payment_summary(_payments(spark, tables_dir))


def default_counts_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.default_counts_by_cohort(_loans(spark, tables_dir), _payments(spark, tables_dir))


def payment_defaults_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.payment_defaults_by_store(_loans(spark, tables_dir), _payments(spark, tables_dir))


# Collections and lead quality -------------------------------------------------


def returned_payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.returned_payment_recovery(_payments(spark, tables_dir), _returns(spark, tables_dir))


def collections_worklist(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    history, payments = _history(spark, tables_dir), _payments(spark, tables_dir)
    return col.collections_worklist(_loans(spark, tables_dir), history, payments, _calls(spark, tables_dir), as_of)


def collections_call_results(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return col.collections_call_results(_calls(spark, tables_dir), _loans(spark, tables_dir), _payments(spark, tables_dir), days)


def call_limit_breaches(spark: SparkSession, tables_dir: str, most: int = 7, days: int = 7) -> DataFrame:
    return col.call_limit_breaches(_calls(spark, tables_dir), _loans(spark, tables_dir), most, days)


def loan_cash_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.loan_cash_ledger(_loans(spark, tables_dir), _payments(spark, tables_dir), _returns(spark, tables_dir))


def call_centre_performance(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cc.call_centre_performance(_calls(spark, tables_dir), _intervals(spark, tables_dir), _logins(spark, tables_dir), as_of)


def interval_staffing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.interval_staffing(_calls(spark, tables_dir), _intervals(spark, tables_dir))


def loan_status_transitions(spark: SparkSession, tables_dir: str, from_month="2023-01-01", to_month="2024-06-01") -> DataFrame:
    return hist.loan_status_transitions(_history(spark, tables_dir), from_month, to_month)


def loan_status_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.loan_status_reconciliation(_loans(spark, tables_dir), _history(spark, tables_dir))


def application_conversion(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    from lendwatch.plans.ingest import application_numbers

    forms = application_numbers(_rd(spark, tables_dir, "application_forms"))
    return leads.application_conversion(forms, _borrowers(spark, tables_dir), _loans(spark, tables_dir), days)


def cohort_repayment_curve(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return leads.cohort_repayment_curve(_loans(spark, tables_dir), _payments(spark, tables_dir), as_of)


def first_payment_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return leads.first_payment_risk(_loans(spark, tables_dir), _borrowers(spark, tables_dir), _payments(spark, tables_dir), as_of)


# Dashboard -----------------------------------------------------------------


def _store_root(spark: SparkSession, store_root: str | None, name: str) -> str:
    from lendwatch.workspace import scratch_dir

    return store_root or scratch_dir(spark, name)


def dashboard_refresh(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Refresh all fifteen slots and return the published points."""
    from lendwatch.plans import dashboard as db
    from lendwatch.sources import load_relations

    store = db.refresh(spark, load_relations(spark, tables_dir), _store_root(spark, store_root, "dashboard"), as_of)
    return db.published_series(store)


def _screen_refresh(spark, tables_dir, screen, as_of, store_root):
    from lendwatch.plans import dashboard as db
    from lendwatch.sources import load_relations

    root = _store_root(spark, store_root, "dashboard")
    store = db.refresh(spark, load_relations(spark, tables_dir), root, as_of, screens=(screen,))
    return db.published_series(store, screens=(screen,))


def screen1_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_root: str | None = None):
    return _screen_refresh(spark, tables_dir, "screen1", as_of, store_root)


def screen2_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_root: str | None = None):
    return _screen_refresh(spark, tables_dir, "screen2", as_of, store_root)


def screen4_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_root: str | None = None):
    return _screen_refresh(spark, tables_dir, "screen4", as_of, store_root)


def dashboard_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fifteen series in long form, computed without publishing."""
    from lendwatch.plans import dashboard as db
    from lendwatch.sources import load_relations

    return db.dashboard_series(load_relations(spark, tables_dir), as_of)


def dashboard_document(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Refresh all slots, write the nested JSON document as one text file
    and return it as read back."""
    from lendwatch.plans import dashboard as db
    from lendwatch.sources import load_relations

    store = db.refresh(
        spark, load_relations(spark, tables_dir), _store_root(spark, store_root, "dashboard"), as_of,
        write_document=False,
    )
    folder = store.write_document()
    return spark.read.text(folder).select(F.col("value").alias("document"))


def series_push(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_root: str | None = None,
    screen: str = "screen2", metric: str = "production",
) -> DataFrame:
    """Pack the loan-production result into one slot, replace that slot and
    return it as published."""
    from lendwatch.plans import dashboard as db

    result = pf.loan_production(_loans(spark, tables_dir), as_of).select(
        F.lit(screen).alias("screen"), F.lit(metric).alias("metric"), "ord", "label",
        F.col("loans").cast("double").alias("value"),
    )
    keys = spark.createDataFrame([(screen, metric)], "screen string, metric string")
    store = db.DashboardStore(spark, _store_root(spark, store_root, "dashboard"))
    store.replace(db.pack_series(result, keys), note=f"push {screen}.{metric} as_of={as_of}")
    cur = store.current()
    return cur.where((F.col("screen") == screen) & (F.col("metric") == metric))


def dashboard_checks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from lendwatch.plans import dashboard as db
    from lendwatch.sources import load_relations

    return db.dashboard_checks(db.dashboard_series(load_relations(spark, tables_dir), as_of))


# Ingestion and record tables -------------------------------------------------


def calls_ingest(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Load calls into a call table partitioned by date; returns the table."""
    from lendwatch.plans import ingest
    from lendwatch.workspace import scratch_dir

    return ingest.calls_ingest(_calls(spark, tables_dir), table_root or scratch_dir(spark, "calls"))


def agent_intervals_ingest(
    spark: SparkSession, tables_dir: str, table_root: str | None = None, quarantine_root: str | None = None
) -> DataFrame:
    from lendwatch.plans import ingest
    from lendwatch.workspace import scratch_dir

    return ingest.agent_intervals_ingest(
        _intervals(spark, tables_dir),
        table_root or scratch_dir(spark, "agent_intervals"),
        quarantine_root or scratch_dir(spark, "agent_intervals_quarantine"),
    )


def borrowers_ingest(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    from lendwatch.plans import ingest
    from lendwatch.workspace import scratch_dir

    return ingest.borrowers_ingest(_borrowers(spark, tables_dir), table_root or scratch_dir(spark, "borrowers"))


def form_record_save(
    spark: SparkSession, tables_dir: str, records_root: str | None = None, quarantine_root: str | None = None
) -> DataFrame:
    """Save the application forms as typed records; returns the record table."""
    from lendwatch.plans import ingest
    from lendwatch.workspace import scratch_dir

    forms = _rd(spark, tables_dir, "application_forms")
    return ingest.form_record_save(
        forms,
        records_root or scratch_dir(spark, "form_records"),
        quarantine_root or scratch_dir(spark, "form_quarantine"),
    ).select("form_id", "datatype", "display_number", "received_at", "payload")


# Caller SQL: loans and principal per origination day and store over a
# window given by parameters.
ORIGINATIONS_BY_STORE_SQL = """
SELECT to_date(origination_ts) AS orig_date,
       lower(rtrim(store_name)) AS store,
       count(*) AS loans,
       sum(principal) AS principal
FROM loan_accounts
WHERE origination_ts BETWEEN CAST(:from_ts AS TIMESTAMP_NTZ) AND CAST(:to_ts AS TIMESTAMP_NTZ)
GROUP BY 1, 2
"""


def run_query(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, sql: str = ORIGINATIONS_BY_STORE_SQL,
    days: int = 7,
) -> DataFrame:
    """Run caller SQL over the six relations, with ``:as_of``, ``:from_ts``
    and ``:to_ts`` bound for the trailing window of ``days`` days."""
    import datetime as dt

    from lendwatch.functions import as_date
    from lendwatch.sources import load_relations
    from lendwatch.sources.sql import run_query as run

    d = as_date(as_of)
    rel = load_relations(spark, tables_dir)
    views = {
        "call_records": rel.calls,
        "agent_intervals": rel.agent_intervals,
        "borrowers": rel.borrowers,
        "loan_accounts": rel.loans,
        "loan_events": rel.loan_events,
        "loan_payments": rel.payments,
    }
    args = {
        "as_of": d.isoformat(),
        "from_ts": f"{(d - dt.timedelta(days=days)).isoformat()} 00:00:00",
        "to_ts": f"{d.isoformat()} 23:59:59",
    }
    return run(spark, sql, views, args)


def monthly_paid_minus_returned(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pay.monthly_paid_minus_returned(_payments(spark, tables_dir), as_of)


def return_customer_count(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.return_customer_count(_loans(spark, tables_dir), as_of)


def dashboard_backfill(
    spark: SparkSession, tables_dir: str, from_date="2024-01-01", to_date=DEFAULT_AS_OF, table_root: str | None = None
) -> DataFrame:
    """Dashboard series for every reporting date in the range, one partition
    per date, as read back."""
    from lendwatch.plans import backfill as bf
    from lendwatch.sources import load_relations
    from lendwatch.workspace import scratch_dir

    table = bf.backfill(
        spark, load_relations(spark, tables_dir), table_root or scratch_dir(spark, "backfill"), from_date, to_date
    )
    return bf.backfilled(table)


def dashboard_history_checks(
    spark: SparkSession, tables_dir: str, from_date="2024-01-01", to_date=DEFAULT_AS_OF, table_root: str | None = None
) -> DataFrame:
    """The dashboard's laws over every date of a stored backfill."""
    from lendwatch.functions import as_date
    from lendwatch.plans import dashboard as db

    stored = dashboard_backfill(spark, tables_dir, from_date, to_date, table_root)
    days = F.sequence(F.lit(as_date(from_date)), F.lit(as_date(to_date)))
    return db.history_checks(stored, spark.range(1).select(F.explode(days).alias("as_of")))
