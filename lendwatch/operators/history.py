"""Loan history: latest state per loan, balances as of a date, and
collapsing entries that were written twice.

"Latest entry per loan" is an ``max`` over a struct ordered by
(effective time, history id): an aggregate that Spark combines map-side, so
loans with very many entries never land whole in one task, unlike a
``row_number`` window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch import DEFAULT_AS_OF
from lendwatch.functions import as_date, day_end, day_start, month_start, norm, norm_in
from lendwatch.operators.portfolio import OPEN_STATUSES

_STATE_FIELDS = ("history_id", "effective_ts", "loan_status", "outstanding_principal", "outstanding_total")


def _latest(entries: DataFrame, *keys: str) -> DataFrame:
    """Latest entry per ``keys`` by (effective_ts, history_id)."""
    latest = F.max(
        F.struct(
            F.col("effective_ts").alias("ts"),
            F.col("history_id").alias("hid"),
            *[F.col(c) for c in _STATE_FIELDS],
        )
    ).alias("e")
    return entries.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"e.{c}").alias(c) for c in _STATE_FIELDS])


def loan_latest_status(history: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each loan's latest history entry at or before ``as_of`` 23:59:59; ties
    in time go to the highest history id.  Late-arriving rows count by their
    effective time."""
    ts = F.col("effective_ts")
    eligible = history.where(ts.isNotNull() & (ts <= day_end(as_of)))
    return _latest(eligible, "loan_id")


def latest_state(history: DataFrame) -> DataFrame:
    """Each loan's latest dated entry over all of ``history``."""
    return _latest(history.where(F.col("effective_ts").isNotNull()), "loan_id")


def _open_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Open loans, loans with a principal, and the exact principal sum."""
    open_rows = rows.where(norm_in("loan_status", OPEN_STATUSES))
    return open_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("outstanding_principal").alias("nn"),
        F.sum("outstanding_principal").cast("decimal(38,2)").alias("p"),
    )


def outstanding_principal_as_of(
    history: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Open loans and their outstanding principal at the end of each of the
    ``days + 1`` days ending on ``as_of``, from each loan's latest entry.

    One scan and one shuffle of the history: each loan's latest entries at the
    end of every day are maxima of one aggregate, combined before the shuffle.
    """
    last = as_date(as_of)
    ends = [last - dt.timedelta(days=d) for d in range(days, -1, -1)]
    ts = F.col("effective_ts")
    state = F.struct("effective_ts", "history_id", "loan_status", "outstanding_principal", "outstanding_total")
    latest = [F.max(F.when(ts <= day_end(day), state)).alias(f"day{i}") for i, day in enumerate(ends)]
    per_loan = history.where(ts.isNotNull() & (ts <= day_end(last))).groupBy("loan_id").agg(*latest)
    by_day = [F.struct(F.lit(day).alias("as_of"), F.col(f"day{i}").alias("e")) for i, day in enumerate(ends)]
    states = per_loan.select(F.inline(F.array(*by_day))).select("as_of", "e.loan_status", "e.outstanding_principal")
    days_asked = history.sparkSession.createDataFrame([(day,) for day in ends], "as_of date")
    totals = days_asked.join(_open_totals(states, "as_of"), "as_of", "left")
    return totals.select(
        "as_of",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("loans"),
        F.when(F.col("nn") > 0, F.col("p")).cast("decimal(28,2)").alias("principal"),
    )


def loan_status_transitions(
    history: DataFrame, from_month: dt.date | str = "2023-01-01", to_month: dt.date | str = "2024-06-01"
) -> DataFrame:
    """Per month, how many loans went from which status at its start to which at
    its end, and the outstanding principal behind the latter.

    A loan has one row per month with entries.  The months between two such rows,
    in which it keeps its status, become one row that adds it and one that takes it
    away again; only their sums are spread over the months.
    """
    first, last = as_date(from_month).replace(day=1), as_date(to_month).replace(day=1)
    if first > last:
        raise ValueError("from_month lies after to_month")
    after = (last + dt.timedelta(days=32)).replace(day=1)
    entry = F.struct("effective_ts", "history_id", norm("loan_status").alias("status"), F.col("outstanding_principal").cast("decimal(28,2)").alias("principal"))
    # Everything before the first month is one state, told by the month before it.
    month = F.greatest(month_start("effective_ts"), F.add_months(F.lit(first), -1))
    states = history.where(F.col("effective_ts") < day_start(after)).groupBy("loan_id", month.alias("month")).agg(F.max(entry).alias("e"))
    loan = Window.partitionBy("loan_id").orderBy("month")
    states = states.select(
        "month", "e.status", "e.principal", F.lag("e").over(loan).alias("before"), F.coalesce(F.lead("month").over(loan), F.lit(after)).alias("next_month")
    )
    totals = F.sum("n").alias("n"), F.sum("known").alias("known"), F.sum("principal").alias("principal")
    known = F.when(F.col("principal").isNotNull(), 1).otherwise(0)

    moved = states.where("before is not null").select(
        "month", F.col("before.status").alias("from_status"), F.col("status").alias("to_status"), F.lit(1).alias("n"), known.alias("known"), "principal"
    )
    # Kept from the month after the entry up to the one before the next entry.
    kept_from = F.add_months("month", 1)
    signed = lambda at, sign: F.struct(at.alias("month"), F.lit(sign).alias("n"), (sign * known).alias("known"), (sign * F.col("principal")).alias("principal"))
    kept = states.where(kept_from < F.col("next_month")).select("status", F.explode(F.array(signed(kept_from, 1), signed(F.col("next_month"), -1))).alias("c"))
    kept = kept.select("status", "c.*").groupBy("status", "month").agg(*totals)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    grid = kept.select("status").distinct().select("status", F.explode(months).alias("month"), *[F.lit(0).alias(c) for c in ("n", "known", "principal")])
    kept = kept.unionByName(grid).groupBy("status", "month").agg(*totals)
    so_far = Window.partitionBy("status").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = kept.select("month", F.col("status").alias("from_status"), F.col("status").alias("to_status"), *[F.sum(c).over(so_far).alias(c) for c in ("n", "known", "principal")])

    both = moved.unionByName(kept).where(F.col("month").between(first, last)).groupBy("month", "from_status", "to_status").agg(*totals)
    principal = F.when(F.col("known") > 0, F.coalesce("principal", F.lit(0))).cast("decimal(28,2)")
    return both.where("n > 0").select("month", "from_status", "to_status", F.col("n").alias("loans"), principal.alias("principal"))


def loan_status_reconciliation(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Loans whose current status isn't that of their latest dated history entry,
    or that one of the two tables lacks."""
    account = loans.select("loan_id", F.struct("loan_status").alias("account"))
    latest = latest_state(history).select("loan_id", F.struct("loan_status").alias("entry"))
    account_status, history_status = F.col("account.loan_status"), F.col("entry.loan_status")
    problem = (
        F.when(F.col("account").isNull(), "no account")
        .when(F.col("entry").isNull(), "no history")
        .when(~norm(account_status).eqNullSafe(norm(history_status)), "differs")
    )
    both = account.join(latest, "loan_id", "full").select(
        "loan_id", problem.alias("problem"), account_status.alias("account_status"), history_status.alias("history_status")
    )
    return both.where("problem is not null")


def dedup_written_twice(df: DataFrame, id_col: str) -> DataFrame:
    """Rows equal in every column but ``id_col`` (NULLs equal, text exact)
    collapse to the one with the lowest id.  Partial aggregation merges
    copies before the shuffle."""
    others = [c for c in df.columns if c != id_col]
    return df.groupBy(*others).agg(F.min(id_col).alias(id_col)).select(*df.columns)


def loan_events_dedup(history: DataFrame) -> DataFrame:
    return dedup_written_twice(history, "history_id")


def payments_dedup(payments: DataFrame) -> DataFrame:
    return dedup_written_twice(payments, "payment_id")


def approx_balance_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per calendar month of history, approximate quartiles of outstanding
    principal and the exact number of entries with a principal."""
    q = F.percentile_approx(F.col("outstanding_principal").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        history.where(F.col("effective_ts").isNotNull())
        .groupBy(month_start("effective_ts").alias("month"))
        .agg(F.count("outstanding_principal").alias("n"), q.alias("q"))
        .select("month", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])
    )
