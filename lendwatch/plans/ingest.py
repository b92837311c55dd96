"""Loading the raw relations into typed tables.

Each loader returns the typed DataFrame and, given a table root, commits it
as a new version of a :class:`VersionedTable`: a rerun after a stop either
sees the previous committed version or the new one, never a partial or
doubled partition.  Rows that cannot be read are set aside in a quarantine
table with their raw values instead of being dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.numbers import is_json_object, json_number
from lendwatch.sources.versioned import VersionedTable

# Layout of application dates in submitted forms: yyyy-MM-dd HH:mm:ss.S
FORM_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d)\z"

INTERVAL_FIELDS = "logged STRING, occupation STRING, state STRING"
FORM_FIELDS = "DisplayNumber STRING, DateApplicationReceived STRING"


# Calls ---------------------------------------------------------------------


def typed_calls(calls: DataFrame) -> DataFrame:
    """One row per distinct call id (copies of a call are exact), every
    source column unchanged, plus ``call_date``."""
    return calls.dropDuplicates(["call_id"]).withColumn("call_date", F.to_date("call_ts"))


def calls_ingest(calls: DataFrame, table_root: str | None = None) -> DataFrame:
    """Load calls into the call table partitioned by call date.

    The rebalance hint lets adaptive execution split a busy day over
    several writers while keeping each day's files together.
    """
    typed = typed_calls(calls)
    if table_root is None:
        return typed
    table = VersionedTable(calls.sparkSession, table_root)
    table.commit(typed.hint("rebalance", "call_date"), partition_by=("call_date",), note="calls")
    return table.read_latest().select(*typed.columns)


# Agent intervals ------------------------------------------------------------


@dataclass(frozen=True)
class Split:
    """Rows loaded and rows set aside."""

    loaded: DataFrame
    quarantined: DataFrame


def split_agent_intervals(intervals: DataFrame) -> Split:
    readable = is_json_object("stats_json")
    bad = intervals.where(~readable).withColumn("reason", F.lit("stats_json is not a complete JSON object"))
    j = F.from_json("stats_json", INTERVAL_FIELDS)
    good = (
        intervals.where(readable)
        .dropDuplicates()
        .select(
            "agent",
            "stat_ts",
            F.to_date("stat_ts").alias("stat_date"),
            json_number(j["logged"]).alias("logged"),
            json_number(j["occupation"]).alias("occupation"),
            j["state"].alias("state"),
            "stats_json",
        )
    )
    return Split(good, bad)


def agent_intervals_ingest(
    intervals: DataFrame, table_root: str | None = None, quarantine_root: str | None = None
) -> DataFrame:
    """Typed intervals with parsed seconds; unreadable JSON rows go to the
    quarantine with their raw columns.  Exact repeats load once."""
    split = split_agent_intervals(intervals)
    spark = intervals.sparkSession
    if quarantine_root is not None:
        VersionedTable(spark, quarantine_root).commit(split.quarantined, note="agent_intervals quarantine")
    if table_root is None:
        return split.loaded
    table = VersionedTable(spark, table_root)
    table.commit(split.loaded.hint("rebalance", "stat_date"), partition_by=("stat_date",), note="agent_intervals")
    return table.read_latest().select(*split.loaded.columns)


# Borrowers -------------------------------------------------------------------


def typed_borrowers(borrowers: DataFrame) -> DataFrame:
    """Borrowers unchanged, flagging display numbers that are not exactly
    nine ASCII digits as stored (nothing is repaired)."""
    valid = F.coalesce(F.col("display_number").rlike(r"^[0-9]{9}\z"), F.lit(False))
    return borrowers.withColumn("display_valid", valid)


def borrowers_ingest(borrowers: DataFrame, table_root: str | None = None) -> DataFrame:
    typed = typed_borrowers(borrowers)
    if table_root is None:
        return typed
    table = VersionedTable(borrowers.sparkSession, table_root)
    table.commit(typed, note="borrowers")
    return table.read_latest().select(*typed.columns)


# Form records ---------------------------------------------------------------


def form_date(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss.S`` text as ``timestamp_ntz``; NULL for any
    other layout or an impossible date."""
    part = [F.regexp_extract(text, FORM_DATE_PATTERN, i).cast("int") for i in range(1, 8)]
    seconds = (part[5] + part[6] / F.lit(10)).cast("decimal(8,6)")
    return F.when(
        text.rlike(FORM_DATE_PATTERN) & (part[5] < 60),
        F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], seconds),
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (F.rtrim(c) == "")


def form_rejection(forms: DataFrame) -> Column:
    """Why a form cannot be saved, or NULL when it can."""
    dtype, payload = F.col("datatype"), F.col("payload")
    return (
        F.when(dtype.isNull() | (dtype == ""), F.lit("missing datatype"))
        .when(_blank(payload), F.lit("empty payload"))
        .when(~is_json_object(payload), F.lit("payload is not a complete JSON object"))
        .when(F.size(F.json_object_keys(payload)) == 0, F.lit("empty payload object"))
    )


def form_records(forms: DataFrame) -> Split:
    """Split forms into saved records and rejected forms with a reason."""
    tagged = forms.withColumn("reason", form_rejection(forms))
    j = F.from_json("payload", FORM_FIELDS)
    saved = tagged.where(F.col("reason").isNull()).select(
        "form_id",
        "datatype",
        j["DisplayNumber"].alias("display_number"),
        form_date(j["DateApplicationReceived"]).alias("received_at"),
        "payload",
    )
    return Split(saved, tagged.where(F.col("reason").isNotNull()))


def application_numbers(forms: DataFrame) -> DataFrame:
    """When each saveable form arrived and the display number it gives."""
    number = F.from_json("payload", FORM_FIELDS)["DisplayNumber"]
    return forms.where(form_rejection(forms).isNull()).select("received_ts", number.alias("display_number"))


def form_record_save(forms: DataFrame, records_root: str, quarantine_root: str) -> DataFrame:
    """Append the saveable forms to the record table and the rejected ones
    to the quarantine.  Forms already saved by an earlier (possibly stopped)
    run are left out by id, so a rerun saves no form twice."""
    spark = forms.sparkSession
    split = form_records(forms)
    records, quarantine = VersionedTable(spark, records_root), VersionedTable(spark, quarantine_root)
    saved, rejected = split.loaded, split.quarantined
    if records.exists():
        saved = saved.join(records.read_all().select("form_id"), "form_id", "left_anti")
    if quarantine.exists():
        rejected = rejected.join(quarantine.read_all().select("form_id"), "form_id", "left_anti")
    records.commit(saved, note="form records")
    quarantine.commit(rejected, note="rejected forms")
    return records.read_all().drop("version")


# History and payments ---------------------------------------------------------


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("eff_date", F.to_date("effective_ts"))


def history_ingest(history: DataFrame, table_root: str | None = None) -> DataFrame:
    """Loan history unchanged plus ``eff_date``, committed partitioned by it
    so that windowed metrics read only the days they need (rows with no
    effective time land in the NULL partition)."""
    typed = _dated(history)
    if table_root is None:
        return typed
    table = VersionedTable(history.sparkSession, table_root)
    table.commit(typed.hint("rebalance", "eff_date"), partition_by=("eff_date",), note="loan_events")
    return table.read_latest().select(*typed.columns)


def payments_ingest(payments: DataFrame, table_root: str | None = None) -> DataFrame:
    """Payments unchanged plus ``eff_date``, committed partitioned by it."""
    typed = _dated(payments)
    if table_root is None:
        return typed
    table = VersionedTable(payments.sparkSession, table_root)
    table.commit(typed.hint("rebalance", "eff_date"), partition_by=("eff_date",), note="loan_payments")
    return table.read_latest().select(*typed.columns)
