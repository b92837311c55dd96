"""Getting money back: returned payments, the call list of loans in
collections, what the calls bring in, and calls made too often."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch import DEFAULT_AS_OF
from lendwatch.functions import day_end, loan_key, norm_in
from lendwatch.operators.call_center import is_agent
from lendwatch.operators.history import loan_latest_status
from lendwatch.operators.payments import CLEARED, is_debit
from lendwatch.operators.portfolio import OPEN_STATUSES
from lendwatch.operators.timeline import with_nearest_event

COLLECTIONS_CAMPAIGN = "COLLECTIONS<-"
ANSWERED = "ANSWERED"
DAY_MICROS = 24 * 3600 * 10**6


def has_cleared(status: Column | str = "payment_status") -> Column:
    return norm_in(status, [CLEARED])


def returned_payment_recovery(payments: DataFrame, returns: DataFrame) -> DataFrame:
    """Each debit that came back, and the loan's first debit after that which
    cleared.

    A debit came back at its earliest notice with a time.  One has cleared if its
    status says so and it has no notice at all.
    """
    notices = returns.groupBy("payment_id").agg(F.min("returned_ts").alias("returned_ts"))
    debits = payments.where(is_debit())
    returned = debits.join(notices.where("returned_ts is not null"), "payment_id").select("payment_id", "loan_id", "amount", "returned_ts")
    cleared = debits.where(has_cleared()).join(notices, "payment_id", "left_anti")
    times = cleared.select("loan_id", F.struct(F.col("effective_ts").alias("ts")).alias("event")).distinct()
    found = with_nearest_event(returned, times, "loan_id", "returned_ts", "next", later=True, same_time=False)
    days = F.date_diff(F.to_date("next.ts"), F.to_date("returned_ts"))
    return found.select("payment_id", "loan_id", "amount", "returned_ts", F.col("next.ts").alias("cleared_ts"), days.alias("days"))


def collections_worklist(
    loans: DataFrame, history: DataFrame, payments: DataFrame, calls: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Open loans in collections with what is owed, the last cleared debit and
    the calls made since collections began, as known at the end of ``as_of``.

    Calls meet the loans as one row per loan number and day; only those of the
    day on which collections began are looked at one by one.  A start after
    ``as_of`` is still to come, so such a loan isn't on the list.
    """
    end, start = day_end(as_of), F.col("collection_start_ts")
    listed = loans.where((start <= end) & norm_in("loan_status", OPEN_STATUSES)).select(
        "loan_id", "client_id", "loan_number", "collection_start_ts", F.to_date(start).alias("start_day")
    )
    ts = F.col("call_ts")
    calls = calls.where(ts <= end).select(loan_key("params").alias("loan_number"), "call_id", "call_ts", F.to_date(ts).alias("day"))
    calls = calls.where("loan_number is not null").distinct()
    totals = F.count("*").alias("calls"), F.max("call_ts").alias("last_call_ts")
    whole_days = listed.join(calls.groupBy("loan_number", "day").agg(*totals), "loan_number").where("day > start_day")
    first_day = listed.join(calls, "loan_number").where((F.col("day") == F.col("start_day")) & (ts >= start))
    made = whole_days.select("loan_id", "calls", "last_call_ts").unionByName(first_day.groupBy("loan_id").agg(*totals))
    made = made.groupBy("loan_id").agg(F.sum("calls").alias("calls"), F.max("last_call_ts").alias("last_call_ts"))

    owed = loan_latest_status(history, as_of).select("loan_id", F.col("outstanding_total").alias("owed"))
    paid = payments.where(is_debit() & has_cleared() & (F.col("effective_ts") <= end))
    paid = paid.groupBy("loan_id").agg(F.max("effective_ts").alias("last_cleared_ts"))
    for facts in (owed, paid, made):
        listed = listed.join(facts, "loan_id", "left")
    age = F.date_diff(F.lit(str(as_of)).cast("date"), "start_day").alias("days_in_collections")
    return listed.select("loan_id", "client_id", age, "owed", "last_cleared_ts", F.coalesce("calls", F.lit(0)).alias("calls"), "last_call_ts")


def collections_calls(calls: DataFrame, loans: DataFrame) -> DataFrame:
    """The collections campaign's calls about known loans, each call once."""
    answered = F.coalesce(norm_in("disposition", [ANSWERED]), F.lit(False)).alias("answered")
    columns = "call_id", "call_ts", F.col("peer_account").alias("agent"), answered, loan_key("params").alias("loan_number")
    made = calls.where(norm_in("campaign", [COLLECTIONS_CAMPAIGN])).select(*columns)
    made = made.join(loans.select("loan_number", "loan_id"), "loan_number").drop("loan_number")
    others = [c for c in made.columns if c != "call_id"]
    return made.groupBy("call_id").agg(F.min(F.struct(*others)).alias("c")).select("call_id", "c.*")


def collections_call_results(calls: DataFrame, loans: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """Per agent, the collections calls that reached someone and the debits that
    cleared within ``days`` after the agent was the last to talk about the loan."""
    talks = collections_calls(calls, loans).where(F.col("answered") & is_agent("agent"))
    per_loan = talks.groupBy("agent", "loan_id").agg(F.count("*").alias("calls"))
    agents = per_loan.groupBy("agent").agg(F.sum("calls").alias("calls"), F.count("*").alias("loans"))

    cleared = payments.where(is_debit() & has_cleared()).select("loan_id", "effective_ts", "amount")
    last = talks.select("loan_id", F.struct("call_ts", "call_id", "agent").alias("event"))
    credited = with_nearest_event(cleared, last, "loan_id", "effective_ts", "talk")
    soon = F.col("effective_ts") <= F.col("talk.call_ts") + F.make_dt_interval(F.lit(days))
    paid = credited.where(soon).groupBy(F.col("talk.agent").alias("agent")).agg(
        F.count("*").alias("payments"), F.sum(F.col("amount").cast("decimal(28,2)")).alias("amount")
    )
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount")
    return agents.join(paid, "agent", "left").select("agent", "calls", "loans", F.coalesce("payments", F.lit(0)).alias("payments"), amount)


def call_limit_breaches(calls: DataFrame, loans: DataFrame, most: int = 7, days: int = 7) -> DataFrame:
    """Collections calls after which a loan had more than ``most`` in ``days``,
    or that follow a conversation within that time.

    Time is cut into stretches of ``days``.  A call can only look back into its own
    stretch and the one before, so each call goes to two stretches, and a loan that
    is called very often is spread over all of them.
    """
    span = days * DAY_MICROS
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("call_ts"))
    made = collections_calls(calls, loans).select("loan_id", "call_id", "call_ts", "answered", micros.alias("t"))
    own = F.floor(F.col("t") / span)
    dealt = made.withColumn("own", own).withColumn("stretch", F.explode(F.array(own, own + 1)))
    recent = Window.partitionBy("loan_id", "stretch").orderBy("t")
    talk = F.max(F.when(F.col("answered"), F.col("call_ts"))).over(recent.rangeBetween(1 - span, -1))
    counted = dealt.select(
        "loan_id", "call_id", "call_ts", F.count("*").over(recent.rangeBetween(1 - span, 0)).alias("recent_calls"), talk.alias("last_talk_ts"), "own", "stretch"
    )
    breach = (F.col("recent_calls") > most) | F.col("last_talk_ts").isNotNull()
    return counted.where((F.col("own") == F.col("stretch")) & breach).drop("own", "stretch")


def loan_cash_ledger(loans: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """Money lent, paid and paid back in vain on each loan, in time order, with
    the amount still out after each entry.

    Entries are numbered and summed per loan and month.  What earlier months add
    comes from one row per loan and month, so a long ledger is spread over tasks.
    """
    notices = returns.groupBy("payment_id").agg(F.min("returned_ts").alias("returned_ts"))
    paid = payments.where(has_cleared() & F.col("effective_ts").isNotNull() & F.col("amount").isNotNull())
    others = [c for c in payments.columns if c != "payment_id"]
    once = paid.join(notices, "payment_id", "left").groupBy(*others).agg(F.min("payment_id").alias("payment_id"), F.min("returned_ts").alias("returned_ts"))

    def entry(order: int, name: str, ts: Column, amount: Column, payment: Column) -> Column:
        amount = amount.cast("decimal(18,2)").alias("amount")
        return F.struct(ts.alias("entry_ts"), F.lit(order).alias("kind"), payment.alias("payment_id"), F.lit(name).alias("entry"), amount)

    payment, amount = F.col("payment_id"), F.col("amount")
    entries = F.array(entry(2, "payment", F.col("effective_ts"), -amount, payment), entry(3, "returned", F.col("returned_ts"), amount, payment))
    moves = once.select("loan_id", F.explode(entries).alias("e")).where("e.entry_ts is not null")
    moves = moves.join(loans.select("loan_id"), "loan_id", "left_semi")
    lent = entry(1, "lent", F.col("origination_ts"), F.col("principal"), F.lit(None).cast("long"))
    moves = moves.unionByName(loans.select("loan_id", lent.alias("e"))).select("loan_id", "e.*").withColumn("month", F.trunc("entry_ts", "month"))

    exact = F.col("amount").cast("decimal(28,2)")
    unknown = F.count_if((F.col("kind") == 1) & F.col("amount").isNull())
    months = moves.groupBy("loan_id", "month").agg(F.count("*").alias("n"), F.sum(exact).alias("sum"), unknown.alias("unknown"))
    loan = Window.partitionBy("loan_id")
    before = loan.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(
        "loan_id",
        "month",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("entries_before"),
        F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("out_before"),
        (F.sum("unknown").over(loan) > 0).alias("unknown"),
    )
    inside = Window.partitionBy("loan_id", "month").orderBy("entry_ts", "kind", "payment_id")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = moves.withColumns({"place": F.row_number().over(inside), "sum": F.coalesce(F.sum(exact).over(so_far), F.lit(0))})
    balance = F.when(~F.col("unknown"), F.col("out_before") + F.col("sum")).cast("decimal(28,2)")
    return numbered.join(months, ["loan_id", "month"]).select(
        "loan_id", (F.col("place") + F.col("entries_before")).alias("entry_no"), "entry_ts", "entry", "payment_id", "amount", balance.alias("balance")
    )
