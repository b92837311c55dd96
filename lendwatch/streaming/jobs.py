"""Streaming jobs.

The daily metrics are sums per day (or per agent and day).  Each micro-batch
is summed on its own and committed, and a reader adds the batches up.  So no
batch rewrites what earlier ones left, no state is held between batches, and
no row is ever too late: the final result equals the batch metric over the
whole table whatever the arrival order.

Loads that take each id once check a batch against a table of the ids taken
so far instead of keeping every id in state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwatch.functions import round_even
from lendwatch.operators import call_center as cc
from lendwatch.operators import payments as pay
from lendwatch.functions import percent_trunc
from lendwatch.sources.schemas import schema_of
from lendwatch.sources.versioned import VersionedTable


# The most input, in Parquet files, that one micro-batch takes by default.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, name: str, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Relation ``name`` as a stream of Parquet files with its declared schema.

    A micro-batch takes ``files_per_trigger`` files or, if that is not given,
    files of up to ``BATCH_BYTES``.  A backlog of many files then needs few
    batches, and each of them has work for all executors.
    """
    reader = spark.readStream.schema(schema_of(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source_dir)


@dataclass(frozen=True)
class DailyMetric:
    """A metric per day (and agent) that adds up over batches."""

    keys: tuple[str, ...]
    totals: Callable[[DataFrame], DataFrame]  # source rows -> one row of sums per key
    finish: Callable[[DataFrame], DataFrame] = lambda sums: sums  # adds what follows from the sums


@dataclass
class StreamSink:
    """Commits the sums of each micro-batch as a version of its own.

    The epochs already published are read once per run (a restart makes a
    new sink) and kept in memory, so a replayed epoch is skipped without
    re-reading every commit marker on each micro-batch.
    """

    table: VersionedTable
    metric: DailyMetric
    published: set | None = None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if self.published is None:
            self.published = self.table.notes()
        note = f"epoch={epoch_id}"
        if note in self.published:
            return
        self.table.commit(self.metric.totals(batch), note=note)
        self.published.add(note)


def _start(rows: DataFrame, metric: DailyMetric, sink_root: str, checkpoint: str, name: str, once: bool) -> StreamingQuery:
    table = VersionedTable(rows.sparkSession, sink_root)
    writer = (
        rows.writeStream.queryName(name)
        .foreachBatch(StreamSink(table, metric))
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rows(spark: SparkSession, sink_root: str, keys: list[str]) -> DataFrame:
    """The metric with these ``keys`` over all batches published so far."""
    metric = next(m for m in METRICS if m.keys == tuple(keys))
    rows = VersionedTable(spark, sink_root).read_all().drop("version")
    sums = [F.sum(c).alias(c) for c in rows.columns if c not in keys]
    return metric.finish(rows.groupBy(*keys).agg(*sums))


# Contact time --------------------------------------------------------------


def contact_time_totals(calls: DataFrame) -> DataFrame:
    return (
        cc.contact_calls(calls)
        .groupBy(F.to_date("call_ts").alias("call_date"))
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("v").alias("wait_sum"))
    )


CONTACT_TIME = DailyMetric(
    ("call_date",), contact_time_totals,
    lambda sums: sums.withColumn("avg_wait", round_even(F.col("wait_sum") / F.col("calls"))),
)


def start_time_to_contact(spark, source_dir, sink_root, checkpoint, once=True, files_per_trigger=None):
    calls = read_stream(spark, "call_records", source_dir, files_per_trigger)
    return _start(calls, CONTACT_TIME, sink_root, checkpoint, "time_to_contact_stream", once)


# Agent productivity ----------------------------------------------------------


def productivity_totals(intervals: DataFrame) -> DataFrame:
    return (
        cc.kept_intervals(intervals)
        .groupBy("agent", F.to_date("stat_ts").alias("stat_date"))
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.sum("logged_capped").alias("logged"),
            F.sum("occupation_capped").alias("occupation"),
        )
    )


PRODUCTIVITY = DailyMetric(
    ("agent", "stat_date"), productivity_totals,
    lambda sums: sums.withColumn(
        "production", round_even(F.coalesce(F.col("occupation") * 100 / F.col("logged"), F.lit(0.0)))
    ),
)


def start_agent_productivity(spark, source_dir, sink_root, checkpoint, once=True, files_per_trigger=None):
    intervals = read_stream(spark, "agent_intervals", source_dir, files_per_trigger)
    return _start(intervals, PRODUCTIVITY, sink_root, checkpoint, "agent_productivity_stream", once)


# Loads that take each key once -------------------------------------------------


@dataclass
class TakenKeys:
    """The keys that a load has taken so far: an id and its date, one version
    per epoch.

    The files hold nothing else and lie in no folder per date, so checking a
    batch stays cheap.  Only keys of dates between the batch's first and last
    are read.  The join is a merge join however small its sides look: these
    tables grow, and a broadcast would pass them through the driver each time.
    """

    table: VersionedTable
    id_col: str
    date_col: str
    epochs: set | None = None

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The distinct keys of ``rows`` that no epoch has taken."""
        keys = rows.select(self.id_col, self.date_col).distinct()
        if not self.table.exists():
            return keys
        first, last = rows.agg(F.min(self.date_col), F.max(self.date_col)).first()
        taken = self.table.read_all().where(F.col(self.date_col).between(first, last))
        return keys.join(taken.select(*keys.columns).hint("merge"), keys.columns, "left_anti")

    def take(self, rows: DataFrame, note: str) -> DataFrame:
        """The keys that are new with the epoch ``note``; a replayed epoch
        gets the same ones again."""
        if self.epochs is None:
            self.epochs = self.table.notes()
        if note not in self.epochs:
            self.table.commit(self.unseen(rows), note=note)
            self.epochs.add(note)
        return self.table.read_all(note=note).select(self.id_col, self.date_col)


# Loan production ---------------------------------------------------------------


def production_totals(loans: DataFrame) -> DataFrame:
    return loans.groupBy("orig_date").agg(F.count(F.lit(1)).alias("loans"))


LOAN_PRODUCTION = DailyMetric(("orig_date",), production_totals)


@dataclass
class LoanProductionSink:
    """Counts each batch's new loans (a loan id once) per origination date."""

    loans: TakenKeys
    counts: StreamSink

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        fresh = self.loans.take(batch.withColumn("orig_date", F.to_date("origination_ts")), f"epoch={epoch_id}")
        self.counts(fresh, epoch_id)


def start_loan_production(spark, source_dir, sink_root, checkpoint, once=True, files_per_trigger=None):
    loans = read_stream(spark, "loan_accounts", source_dir, files_per_trigger)
    taken = TakenKeys(VersionedTable(spark, f"{sink_root}-loans"), "loan_id", "orig_date")
    sink = LoanProductionSink(taken, StreamSink(VersionedTable(spark, sink_root), LOAN_PRODUCTION))
    writer = (
        loans.writeStream.queryName("loan_production_stream")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Payment returns ---------------------------------------------------------------


def returns_totals(payments: DataFrame) -> DataFrame:
    returned, settled = pay.returned_counts(F.col("payment_status"))
    dated = payments.where(F.col("effective_ts").isNotNull())
    return dated.groupBy(F.to_date("effective_ts").alias("eff_date")).agg(
        settled.alias("settled"), returned.alias("returned")
    )


PAYMENT_RETURNS = DailyMetric(
    ("eff_date",), returns_totals,
    lambda sums: sums.withColumn("percent", percent_trunc("returned", "settled")),
)


def start_payment_returns(spark, source_dir, sink_root, checkpoint, once=True, files_per_trigger=None):
    payments = read_stream(spark, "loan_payments", source_dir, files_per_trigger)
    return _start(payments, PAYMENT_RETURNS, sink_root, checkpoint, "payment_returns_stream", once)


METRICS = (CONTACT_TIME, PRODUCTIVITY, LOAN_PRODUCTION, PAYMENT_RETURNS)


# Call load ---------------------------------------------------------------------


@dataclass
class CallLoadSink:
    """Appends each micro-batch's new calls to the call table.

    Whether a call is new is asked of the taken keys next to the table, which
    keeps the load exact for any lateness without holding every call id in
    streaming state.
    """

    table: VersionedTable
    calls: TakenKeys
    epochs: set | None = None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if self.epochs is None:
            self.epochs = self.table.notes()
        note = f"epoch={epoch_id}"
        if note in self.epochs:
            return
        dated = batch.withColumn("call_date", F.to_date("call_ts"))
        new = self.calls.take(dated, note).hint("merge")
        fresh = dated.join(new, ["call_id", "call_date"], "left_semi").dropDuplicates(["call_id"])
        self.table.commit(fresh.hint("rebalance", "call_date"), partition_by=("call_date",), note=note)
        self.epochs.add(note)


def start_calls_load(spark, source_dir, table_root, checkpoint, once=True, files_per_trigger=None):
    """Append distinct calls to the call table partitioned by call date."""
    calls = read_stream(spark, "call_records", source_dir, files_per_trigger)
    taken = TakenKeys(VersionedTable(spark, f"{table_root.rstrip('/')}/taken"), "call_id", "call_date")
    writer = (
        calls.writeStream.queryName("calls_ingest_stream")
        .foreachBatch(CallLoadSink(VersionedTable(spark, table_root), taken))
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_calls(spark: SparkSession, table_root: str) -> DataFrame:
    return VersionedTable(spark, table_root).read_all().drop("version")
