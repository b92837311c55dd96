"""Declared schemas of the source relations.

The sources hand over raw rows; columns keep their source types (times are
zone-less ``timestamp_ntz``, money is ``decimal(18,2)``, flags are
``tinyint``).  Reading with a declared schema means a changed upstream type
fails at the scan instead of silently changing a metric.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CALL_RECORDS = _schema(
    ("call_id", LongType()),
    ("call_ts", TimestampNTZType()),
    ("campaign", StringType()),
    ("peer_account", StringType()),
    ("params", StringType()),
    ("duration_s", IntegerType()),
    ("disposition", StringType()),
    ("caller_number", StringType()),
)

AGENT_INTERVALS = _schema(
    ("agent", StringType()),
    ("stat_ts", TimestampNTZType()),
    ("stats_json", StringType()),
    ("interval_s", IntegerType()),
)

BORROWERS = _schema(
    ("client_id", LongType()),
    ("display_number", StringType()),
    ("created_ts", TimestampNTZType()),
    ("state", StringType()),
    ("email", StringType()),
    ("source", StringType()),
)

LOAN_ACCOUNTS = _schema(
    ("loan_id", LongType()),
    ("loan_number", StringType()),
    ("client_id", LongType()),
    ("store_name", StringType()),
    ("loan_status", StringType()),
    ("origination_ts", TimestampNTZType()),
    ("effective_ts", TimestampNTZType()),
    ("collection_start_ts", TimestampNTZType()),
    ("principal", MONEY),
)

LOAN_EVENTS = _schema(
    ("history_id", LongType()),
    ("loan_id", LongType()),
    ("effective_ts", TimestampNTZType()),
    ("loan_status", StringType()),
    ("outstanding_principal", MONEY),
    ("outstanding_total", MONEY),
    ("memo", StringType()),
)

LOAN_PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("loan_id", LongType()),
    ("effective_ts", TimestampNTZType()),
    ("payment_status", StringType()),
    ("is_debit", ByteType()),
    ("amount", MONEY),
    ("payment_method", StringType()),
    ("return_code", StringType()),
)

APPLICATION_FORMS = _schema(
    ("form_id", LongType()),
    ("received_ts", TimestampNTZType()),
    ("datatype", StringType()),
    ("payload", StringType()),
)

PAYMENT_RETURNS = _schema(
    ("return_id", LongType()),
    ("payment_id", LongType()),
    ("returned_ts", TimestampNTZType()),
    ("reason", StringType()),
)

AGENT_LOGINS = _schema(
    ("login_id", LongType()),
    ("agent", StringType()),
    ("login_ts", TimestampNTZType()),
    ("site", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "call_records": CALL_RECORDS,
    "agent_intervals": AGENT_INTERVALS,
    "borrowers": BORROWERS,
    "loan_accounts": LOAN_ACCOUNTS,
    "loan_events": LOAN_EVENTS,
    "loan_payments": LOAN_PAYMENTS,
    "application_forms": APPLICATION_FORMS,
    "payment_returns": PAYMENT_RETURNS,
    "agent_logins": AGENT_LOGINS,
}


def schema_of(name: str) -> StructType:
    try:
        return SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown relation {name!r}; known: {sorted(SCHEMAS)}") from None
