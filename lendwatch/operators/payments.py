"""Payment metrics: return rate and first, second and third payment
defaults.

A loan's debit positions are defined over its whole debit history, before
any reporting window is applied.  The first and second debit times come from
aggregations (``min``) that Spark combines map-side, so a loan with very many
payments never concentrates raw rows in a single task; later steps join the
per-loan times back with adaptive skew handling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch import DEFAULT_AS_OF
from lendwatch.functions import (
    day_end,
    month_start,
    norm,
    norm_in,
    percent_trunc,
    trailing_window,
    ts_literal,
    within_days,
)
from lendwatch.functions.time import END_OF_DAY
from lendwatch.operators.portfolio import last_months, store_key
from lendwatch.workspace import reliable_checkpoint

# Payment statuses, compared as the sources compare text.
CLEARED = "Checked"
RETURNED_STATUSES = ("Rejected", "None")  # 'None' is a real status text, not NULL
SETTLED_STATUSES = ("Checked", "Rejected", "None")

RETURNED_LABEL = "Percent of rejected"
FPD_LABEL, SPD_LABEL, TPD_LABEL = "FPD", "SPD", "TPD"


def is_debit(c: Column | str = "is_debit") -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & (x != 0)


def debits(payments: DataFrame) -> DataFrame:
    """Debit rows with a known time; credits and undated rows are dropped."""
    return payments.where(is_debit() & F.col("effective_ts").isNotNull())


def defaulting(status: Column | str = "payment_status") -> Column:
    """A status that did not clear: non-NULL and not 'Checked'."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & (norm(s) != F.lit(CLEARED.lower()))


def dense_positions(times: DataFrame, key: str, order: str, pieces: int | None = None) -> DataFrame:
    """Position of each distinct ``(key, order)`` pair among its key's
    values, from 1, with no gaps, without holding any key in one task.

    The pairs are range-partitioned on ``(key, order)``, so a key with very
    many values spans several partitions.  Each (partition, key) piece is
    ranked locally; the piece's offset is the number of the key's values in
    earlier partitions, from a small table of piece sizes (one row per key
    and partition it touches).
    """
    n = pieces or times.sparkSession.sparkContext.defaultParallelism
    # Piece numbers depend on the sampled range bounds, so they are stored
    # once (a reliable checkpoint) and both branches below read them.
    ranged = reliable_checkpoint(
        times.repartitionByRange(n, key, order).withColumn("_piece", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_piece", key).orderBy(order))
    )
    sizes = local.groupBy(key, "_piece").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return local.join(offsets, [key, "_piece"]).select(
        key, order, (F.col("_local") + F.col("_offset")).cast("int").alias("position")
    )


def payment_positions(payments: DataFrame) -> DataFrame:
    """Each debit with its position among its loan's distinct debit times
    (ties share a position, no gaps).  Same-time retries collapse to one
    (loan, time) pair before ranking, and the ranking splits a loan with very
    many debit times over several tasks; positions join back on both keys."""
    d = debits(payments)
    times = d.select("loan_id", "effective_ts").distinct()
    ranked = dense_positions(times, "loan_id", "effective_ts")
    return d.select("payment_id", "loan_id", "effective_ts", "payment_status").join(
        ranked, ["loan_id", "effective_ts"]
    ).select("payment_id", "loan_id", "effective_ts", "payment_status", "position")


def debit_rows(payments: DataFrame) -> DataFrame:
    """The debit columns every default metric reads: loan, time, status as
    compared, and whether the status is a default."""
    return debits(payments).select(
        "loan_id", "effective_ts", norm("payment_status").alias("status"), defaulting().alias("bad")
    )


def per_loan_debits(payments: DataFrame) -> DataFrame:
    """Per loan with debits: d1, the earliest debit time, and the earliest
    and latest times of a defaulting debit (a map-side combined aggregate)."""
    ts = F.col("effective_ts")
    return debit_rows(payments).groupBy("loan_id").agg(
        F.min(ts).alias("d1"),
        F.min(F.when(F.col("bad"), ts)).alias("first_default"),
        F.max(F.when(F.col("bad"), ts)).alias("last_default"),
    )


def earliest_debits(payments: DataFrame) -> DataFrame:
    """The three earliest distinct debit times of each loan and status as
    compared (NULL its own group), with the loan's first two as d1 and d2.

    No later time can be the first after d1 or d2, as a status has at most two
    times up to d2.  Months are reduced on their own before they meet, so a
    loan with very many debits reaches one task as a few rows per month.
    """
    ts, month = F.col("effective_ts"), F.trunc("effective_ts", "month")
    rows = debit_rows(payments).select("loan_id", "status", "effective_ts").distinct().withColumn("month", month)
    for group in (["loan_id", "status", "month"], ["loan_id", "status"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("effective_ts"))
        rows = rows.withColumn("rank", rank).where("rank <= 3")
    loan = Window.partitionBy("loan_id")
    rows = rows.withColumn("d1", F.min(ts).over(loan))
    return rows.withColumn("d2", F.min(F.when(ts > F.col("d1"), ts)).over(loan)).drop("month", "rank")


def first_debit_times(payments: DataFrame) -> DataFrame:
    """Per loan with debits: d1, d2 (its earliest debit time after d1, NULL
    when there is none) and the first and last defaulting debit times."""
    second = earliest_debits(payments).groupBy("loan_id").agg(F.min("d2").alias("d2"))
    return per_loan_debits(payments).join(second, "loan_id", "left")


def default_groups(payments: DataFrame) -> DataFrame:
    """Groups of a loan's debits by status as compared (NULL its own group)
    with the group's earliest time after d1 (``t_after_first``) and after d2
    (``t_after_second``); groups with neither are absent."""
    ts = F.col("effective_ts")
    return earliest_debits(payments).where(ts > F.col("d1")).groupBy("loan_id", "status").agg(
        F.min(ts).alias("t_after_first"),
        F.min(F.when(ts > F.col("d2"), ts)).alias("t_after_second"),
    )


def first_payment_default(payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Loans with a non-cleared debit at their first debit time d1, d1 in
    ``W(days)``.  A loan defaulted at d1 exactly when its earliest
    defaulting debit is at d1, so the shared per-loan aggregate decides it."""
    per_loan = per_loan_debits(payments)
    hit = (F.col("first_default") == F.col("d1")) & trailing_window("d1", as_of, days, END_OF_DAY)
    return per_loan.agg(F.lit(FPD_LABEL).alias("label"), F.count_if(hit).alias("loans"))


def _defaults_in_window(groups: DataFrame, time_col: str, label: str, as_of, days: int) -> DataFrame:
    # Sum over the groups in the window: NULL when none is, 0 when none defaults.
    in_window = groups.where(trailing_window(time_col, as_of, days, END_OF_DAY))
    return in_window.agg(
        F.lit(label).alias("label"),
        F.sum(F.when(defaulting("status"), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("defaults"),
    )


def second_payment_default(payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Non-cleared statuses first seen after a loan's first debit time,
    counted once per (loan, status) whose first sighting is in ``W(days)``."""
    return _defaults_in_window(default_groups(payments), "t_after_first", SPD_LABEL, as_of, days)


def third_payment_default(payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """As the second payment default, after the loan's second distinct debit
    time; loans without one contribute nothing."""
    return _defaults_in_window(default_groups(payments), "t_after_second", TPD_LABEL, as_of, days)


def returned_counts(status: Column) -> tuple[Column, Column]:
    returned = F.count_if(norm_in(status, RETURNED_STATUSES))
    settled = F.count_if(norm_in(status, SETTLED_STATUSES))
    return returned, settled


def returned_percent(payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Rejected (or 'None') payments as a truncated percentage of settled
    payments effective in ``W(days)``, debits and credits alike."""
    returned, settled = returned_counts(F.col("payment_status"))
    return (
        within_days(payments, "effective_ts", as_of, days, END_OF_DAY, "eff_date")
        .agg(returned.alias("r"), settled.alias("s"))
        .select(F.lit(RETURNED_LABEL).alias("label"), percent_trunc("r", "s").alias("percent"))
    )


def returned_percent_by_month(payments: DataFrame) -> DataFrame:
    """The return rate per calendar month of payment history."""
    returned, settled = returned_counts(F.col("payment_status"))
    return (
        payments.where(F.col("effective_ts").isNotNull())
        .groupBy(month_start("effective_ts").alias("month"))
        .agg(settled.alias("settled"), returned.alias("returned"))
        .withColumn("percent", percent_trunc("returned", "settled"))
    )


def returns_daily_totals(payments: DataFrame) -> DataFrame:
    """Settled and returned payments per effective date."""
    returned, settled = returned_counts(F.col("payment_status"))
    return (
        payments.where(F.col("effective_ts").isNotNull())
        .groupBy(F.to_date("effective_ts").alias("eff_date"))
        .agg(settled.alias("settled"), returned.alias("returned"))
    )


def payment_status_mix_by_day(payments: DataFrame) -> DataFrame:
    """Payments and exact amounts per effective date, direction and status."""
    return payments.groupBy(
        F.to_date("effective_ts").alias("eff_date"), "is_debit", norm("payment_status").alias("status")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


def loan_payment_summary(payments: DataFrame) -> DataFrame:
    """Per loan: debit and credit counts, first two debit times, returned
    payments and the exact debit amount."""
    debit = is_debit()
    dated_debit_ts = F.when(debit, F.col("effective_ts"))
    returned, _ = returned_counts(F.col("payment_status"))
    totals = payments.groupBy("loan_id").agg(
        F.count_if(debit).alias("debits"),
        F.count_if(F.col("is_debit") == 0).alias("credits"),
        F.min(dated_debit_ts).alias("first_debit_ts"),
        returned.alias("rejected"),
        F.sum(F.when(debit, F.col("amount"))).cast("decimal(28,2)").alias("debit_amount"),
    )
    seconds = first_debit_times(payments).select("loan_id", F.col("d2").alias("second_debit_ts"))
    return totals.join(seconds, "loan_id", "left").select(
        "loan_id", "debits", "credits", "first_debit_ts", "second_debit_ts", "rejected", "debit_amount"
    )


def loan_default_flags(payments: DataFrame) -> DataFrame:
    """Per loan with debits, over its whole history: whether it defaulted at
    its first debit time, after it, and after its second debit time."""
    return first_debit_times(payments).select(
        "loan_id",
        F.coalesce(F.col("first_default") == F.col("d1"), F.lit(False)).alias("fpd"),
        F.coalesce(F.col("last_default") > F.col("d1"), F.lit(False)).alias("spd"),
        F.coalesce(F.col("last_default") > F.col("d2"), F.lit(False)).alias("tpd"),
    )


def default_counts_by_cohort(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per origination month: loans originated and those showing first,
    second and third payment defaults over all their history."""
    flags = loan_default_flags(payments)
    return (
        loans.select("loan_id", month_start("origination_ts").alias("cohort_month"))
        .join(flags, "loan_id", "left")
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("fpd")).alias("fpd_loans"),
            F.count_if(F.col("spd")).alias("spd_loans"),
            F.count_if(F.col("tpd")).alias("tpd_loans"),
        )
    )


def payment_defaults_by_store(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per store: loans, paying loans and first, second and third payment
    defaults over all history."""
    flags = loan_default_flags(payments).withColumn("paying", F.lit(True))
    return (
        loans.select("loan_id", store_key().alias("store"))
        .join(flags, "loan_id", "left")
        .groupBy("store")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.coalesce(F.col("paying"), F.lit(False))).alias("paying"),
            F.count_if(F.col("fpd")).alias("fpd_loans"),
            F.count_if(F.col("spd")).alias("spd_loans"),
            F.count_if(F.col("tpd")).alias("tpd_loans"),
        )
    )


# Statuses of a debit that came back after it was made.
BOUNCED_STATUSES = ("Returned", "Rejected", "None")


def monthly_paid_minus_returned(
    payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, months: int = 3
) -> DataFrame:
    """For each of the last ``months`` calendar months up to ``as_of``:
    debits made (count and exact amount), debits that came back (returned,
    rejected or 'None'), and made minus returned.  Months without payments
    show zeros."""
    starts = last_months(as_of, months)
    window = (F.col("effective_ts") >= ts_literal(f"{starts[0].isoformat()} 00:00:00")) & (
        F.col("effective_ts") <= day_end(as_of)
    )
    dated = debits(payments).where(window)
    bounced = norm_in("payment_status", BOUNCED_STATUSES)
    per_month = dated.groupBy(month_start("effective_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("made"),
        F.sum("amount").cast("decimal(28,2)").alias("made_amount"),
        F.count_if(bounced).alias("returned"),
        F.sum(F.when(bounced, F.col("amount"))).cast("decimal(28,2)").alias("returned_amount"),
    )
    calendar = payments.sparkSession.createDataFrame([(s,) for s in starts], "month date")
    zero = F.lit(0).cast("decimal(28,2)")
    return calendar.join(per_month, "month", "left").select(
        "month",
        F.coalesce("made", F.lit(0)).cast("bigint").alias("made"),
        F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
        (F.coalesce("made", F.lit(0)) - F.coalesce("returned", F.lit(0))).cast("bigint").alias("net"),
        F.coalesce("made_amount", zero).alias("made_amount"),
        F.coalesce("returned_amount", zero).alias("returned_amount"),
        (F.coalesce("made_amount", zero) - F.coalesce("returned_amount", zero)).cast("decimal(28,2)").alias("net_amount"),
    )
