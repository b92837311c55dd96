"""Call-centre metrics: contact time, agent productivity and call counts.

Calls carry their wait in the positional ``params`` text; agent intervals
carry logged and occupied seconds in a JSON object.  Both are read with
built-in expressions (``substring_index``, ``from_json``) so the work stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch import DEFAULT_AS_OF
from lendwatch.functions import (
    capped,
    day_label,
    digits_value,
    distinct_estimate,
    is_json_object,
    json_number,
    loan_key,
    norm,
    norm_in,
    round_even,
    wait_text,
    within_days,
    wait_value,
)
from lendwatch.functions.numbers import SKETCH_LG_K
from lendwatch.functions.time import END_OF_DAY, START_OF_DAY
from lendwatch.operators.timeline import with_nearest_event

# Dialer campaigns whose calls measure contact time on new loans.
LOAN_CAMPAIGNS = ("LOANS<-", "LOANPredictive<-")
# System peers that are not agents.
SYSTEM_PEERS = ("PowerDialer", "Predictive")

# Fields read from the agent interval JSON; numbers arrive as numbers or as
# quoted text, so they are read as text and cast.
INTERVAL_JSON_SCHEMA = "logged STRING, occupation STRING, state STRING"


def is_agent(peer: Column | str = "peer_account") -> Column:
    """Whether a peer is a person and not a dialer."""
    peer = F.col(peer) if isinstance(peer, str) else peer
    return peer.isNotNull() & ~norm_in(peer, SYSTEM_PEERS)


def call_wait_values(calls: DataFrame) -> DataFrame:
    """Per call row: the positional wait text and the number it stands for
    in the contact-time metric (NULL for texts of two or more characters)."""
    text = wait_text("params")
    return calls.select(
        "call_id",
        "call_ts",
        text.alias("wait_text"),
        wait_value(text).alias("wait_value"),
    )


def contact_calls(calls: DataFrame) -> DataFrame:
    """Loan-campaign agent calls with a usable wait value ``v``."""
    return (
        calls.where(norm_in("campaign", LOAN_CAMPAIGNS))
        .where(is_agent())
        .where(F.col("params").isNotNull())
        .withColumn("v", wait_value(wait_text("params")))
        .where(F.col("v").isNotNull())
    )


def time_to_contact(calls: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per call date, the mean minutes waited (rounded half to even) over
    qualifying calls from ``as_of - days`` 00:00:00 to ``as_of`` 00:00:00.

    Columns: call_date, label ('June 5'), avg_wait.
    """
    kept = contact_calls(within_days(calls, "call_ts", as_of, days, START_OF_DAY, "call_date"))
    return (
        kept.groupBy(F.to_date("call_ts").alias("call_date"))
        .agg(round_even(F.avg("v")).alias("avg_wait"))
        .select("call_date", day_label("call_date").alias("label"), "avg_wait")
    )


def time_to_contact_by_campaign(calls: DataFrame) -> DataFrame:
    """The contact-time rules over all call history, per call date and loan
    campaign (given in its canonical spelling)."""
    campaign = (
        F.when(norm("campaign") == LOAN_CAMPAIGNS[0].lower(), F.lit(LOAN_CAMPAIGNS[0]))
        .otherwise(F.lit(LOAN_CAMPAIGNS[1]))
    )
    return (
        contact_calls(calls)
        .groupBy(F.to_date("call_ts").alias("call_date"), campaign.alias("campaign"))
        .agg(F.count(F.lit(1)).alias("calls"), round_even(F.avg("v")).alias("avg_wait"))
    )


def contact_daily_totals(calls: DataFrame) -> DataFrame:
    """Per call date: kept calls and the sum of their wait values.  The
    additive form of the contact-time metric, used by the streaming job."""
    return (
        contact_calls(calls)
        .groupBy(F.to_date("call_ts").alias("call_date"))
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("v").alias("wait_sum"))
    )


def agent_interval_values(intervals: DataFrame) -> DataFrame:
    """Per interval row: logged and occupied seconds read from the JSON
    text, raw and capped at 900.  Unreadable JSON gives NULLs."""
    j = F.when(is_json_object("stats_json"), F.from_json("stats_json", INTERVAL_JSON_SCHEMA))
    return (
        intervals.select("agent", "stat_ts", j.alias("j"))
        .select(
            "agent",
            "stat_ts",
            json_number("j.logged").alias("logged"),
            json_number("j.occupation").alias("occupation"),
        )
        .withColumn("logged_capped", capped("logged"))
        .withColumn("occupation_capped", capped("occupation"))
    )


def _production(occupied_sum: str, logged_sum: str):
    # Occupied share of logged time, in percent; 0 when nothing was occupied.
    return round_even(F.coalesce(F.col(occupied_sum) * 100 / F.col(logged_sum), F.lit(0.0)))


def kept_intervals(intervals: DataFrame) -> DataFrame:
    """The values of intervals with logged time.

    They pass through ``inline`` because Spark would otherwise move the filter
    before the parsing, and read each JSON text several times more for it.
    """
    values = agent_interval_values(intervals)
    read = F.struct(*[c for c in values.columns if c not in ("agent", "stat_ts")])
    return values.select("agent", "stat_ts", F.inline(F.array(read))).where(F.col("logged") > 0)


def agent_productivity(
    intervals: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Per agent, 100 x occupied / logged seconds over ``W(days)``, each
    interval capped at 900, rounded half to even, with a gap-free rank
    (highest production first, ties by agent).

    The rank is a global ordering of one row per agent, which is bounded by
    the staff of the call centre, not by the data volume.
    """
    per_agent = (
        kept_intervals(within_days(intervals, "stat_ts", as_of, days, END_OF_DAY, "stat_date"))
        .groupBy("agent")
        .agg(F.sum("logged_capped").alias("l"), F.sum("occupation_capped").alias("o"))
        .select("agent", _production("o", "l").alias("production"))
    )
    order = Window.orderBy(F.col("production").desc(), F.col("agent").asc())
    return per_agent.withColumn("rank", F.row_number().over(order).cast("int"))


def agent_productivity_daily(intervals: DataFrame) -> DataFrame:
    """Productivity per agent and calendar day over all interval history."""
    return (
        kept_intervals(intervals)
        .groupBy("agent", F.to_date("stat_ts").alias("stat_date"))
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.sum("logged_capped").alias("l"),
            F.sum("occupation_capped").alias("o"),
        )
        .select("agent", "stat_date", "intervals", _production("o", "l").alias("production"))
    )


def agent_daily_totals(intervals: DataFrame) -> DataFrame:
    """Additive per-agent-day sums behind the productivity metric."""
    return (
        kept_intervals(intervals)
        .groupBy("agent", F.to_date("stat_ts").alias("stat_date"))
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.sum("logged_capped").alias("logged_sum"),
            F.sum("occupation_capped").alias("occupation_sum"),
        )
    )


def calls_per_agent_day(calls: DataFrame) -> DataFrame:
    """Distinct calls and distinct answered calls per call date and peer.

    Copies of a call are exact, so the calls are first reduced to one row
    per (date, peer, call_id) with partial aggregation, which also keeps a
    hot agent login from concentrating raw rows in one task.
    """
    per_call = calls.groupBy(
        F.to_date("call_ts").alias("call_date"), "peer_account", "call_id"
    ).agg(F.max(F.col("disposition") == F.lit("ANSWERED")).alias("answered"))
    return per_call.groupBy("call_date", "peer_account").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("answered")).alias("answered"),
    )


def approx_distinct_callers(calls: DataFrame, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Per call date, an estimate of distinct caller numbers (exact text) and
    the exact number of distinct calls (repeat deliveries count once)."""
    # Copies of a call go first: an exact count beside a sketch would make
    # Spark keep one sketch per call.
    once = calls.groupBy(F.to_date("call_ts").alias("call_date"), "call_id").agg(F.max("caller_number").alias("caller_number"))
    return once.groupBy("call_date").agg(
        distinct_estimate("caller_number", lg_config_k).alias("callers"),
        F.count("*").alias("calls"),
    )


def approx_wait_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per call date, approximate median and 90th percentile of the wait
    minutes over calls whose wait text is all ASCII digits."""
    w = digits_value(wait_text("params"))
    vals = calls.select(F.to_date("call_ts").alias("call_date"), w.alias("w")).where(
        F.col("w").isNotNull()
    )
    q = F.percentile_approx("w", [0.5, 0.9], accuracy)
    return (
        vals.groupBy("call_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "call_date",
            "n",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
        )
    )


def calls_with_loans(calls: DataFrame, loans: DataFrame) -> DataFrame:
    """Calls matched to the loan whose number is the call's ``id`` field
    (first field of params, exact text).  Repeat deliveries give one row.

    Only calls with a key reach the join; the loan side is one row per loan
    number, and Spark sizes the join strategy at run time.
    """
    keyed = calls.select("call_id", "call_ts", loan_key("params").alias("loan_number")).where(
        F.col("loan_number").isNotNull()
    )
    matched = keyed.join(loans.select("loan_number", "loan_id", "client_id"), "loan_number")
    return matched.dropDuplicates(["call_id"]).select("call_id", "call_ts", "loan_id", "client_id")


def first_contact_by_loan(calls: DataFrame, loans: DataFrame) -> DataFrame:
    """Per loan, the first call about it on or after its origination date and
    the days between, as fresh leads should be called the same day.

    Calls are reduced to the first of each loan number and day before the join,
    so a number that is called very often joins as one row a day.  A loan never
    called, or without an origination time, has NULLs and ``same_day`` false.
    """
    first = F.min(F.struct("call_ts", "call_id"))
    number = loan_key("params").alias("loan_number")
    daily = calls.where(F.col("call_ts").isNotNull()).groupBy(number, F.to_date("call_ts").alias("call_day")).agg(first.alias("call"))
    opened = loans.select("loan_id", "origination_ts", "loan_number", F.to_date("origination_ts").alias("opened"))
    firsts = (
        opened.select("loan_number", "opened").distinct()
        .join(daily, "loan_number")
        .where("call_day >= opened")
        .groupBy("loan_number", "opened")
        .agg(F.min("call").alias("call"))
    )
    days = F.date_diff(F.to_date("call.call_ts"), "opened")
    return opened.join(firsts, ["loan_number", "opened"], "left").select(
        "loan_id",
        "origination_ts",
        F.col("call.call_id").alias("first_call_id"),
        F.col("call.call_ts").alias("first_call_ts"),
        days.alias("days"),
        F.coalesce(days == 0, F.lit(False)).alias("same_day"),
    )


def call_centre_performance(
    calls: DataFrame, intervals: DataFrame, logins: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Staff and calls of each call-centre site over ``W(days)``.

    An agent works at the site of the latest login, so every interval and every
    call is placed by the login before it.  Per site: agents logged, their logged
    and occupied seconds and ``production`` (as in :func:`agent_productivity`), the
    calls they had, each once, those answered, and the mean seconds of these.
    Work before an agent's first login, or after one without a site, has site NULL.
    """
    site = F.initcap(norm("site")).alias("site")
    latest = logins.select("agent", F.struct("login_ts", "login_id", site).alias("event"))
    staff = kept_intervals(within_days(intervals, "stat_ts", as_of, days, END_OF_DAY, "stat_date"))
    staff = with_nearest_event(staff, latest, "agent", "stat_ts", "login")
    per_agent = staff.groupBy("login.site", "agent").agg(F.sum("logged_capped").alias("logged"), F.sum("occupation_capped").alias("occupied"))
    staff = per_agent.groupBy("site").agg(
        F.count("*").alias("agents"), F.sum("logged").alias("logged_seconds"), F.coalesce(F.sum("occupied"), F.lit(0.0)).alias("occupied_seconds")
    )

    taken = within_days(calls, "call_ts", as_of, days, END_OF_DAY, "call_date").where(is_agent())
    answered = F.coalesce(norm_in("disposition", ["ANSWERED"]), F.lit(False)).alias("answered")
    taken = taken.select("call_id", F.col("peer_account").alias("agent"), "call_ts", answered, "duration_s").distinct()
    taken = with_nearest_event(taken, latest, "agent", "call_ts", "login")
    talk = F.avg(F.when(F.col("answered"), F.col("duration_s")))
    taken = taken.groupBy("login.site").agg(F.count("*").alias("calls"), F.count_if("answered").alias("answered"), talk.alias("mean_talk_seconds"))

    both = staff.withColumnRenamed("site", "s").join(taken, F.col("s").eqNullSafe(F.col("site")), "full")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return both.select(
        F.coalesce("s", "site").alias("site"),
        count("agents"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("logged_seconds", "occupied_seconds")],
        _production("occupied_seconds", "logged_seconds").alias("production"),
        count("calls"),
        count("answered"),
        "mean_talk_seconds",
    )


QUARTER = 900


def _quarter_hour(ts: Column) -> Column:
    """Start of the quarter hour that holds ``ts``."""
    minute = (F.floor(F.minute(ts) / 15) * 15).cast("int")
    return F.date_trunc("hour", ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minute)


def interval_staffing(calls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per quarter hour, the seconds of agents' calls, the most calls at once,
    the agents logged and their logged seconds.

    A call is cut at the quarter hours that it crosses.  The most calls at once come
    from the changes at each instant, summed before they are put in order.
    """
    ts, seconds = F.col("call_ts"), F.col("duration_s")
    once = calls.where((seconds > 0) & ts.isNotNull() & is_agent()).groupBy("call_id").agg(F.min(F.struct("call_ts", "duration_s")).alias("c"))
    once = once.select("c.*").withColumn("end_ts", ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")))
    step = F.expr("INTERVAL 15 MINUTES")
    starts = F.sequence(_quarter_hour(ts), _quarter_hour(F.col("end_ts") - F.expr("INTERVAL 0.000001 SECOND")), step)
    parts = once.withColumn("interval_start", F.explode(starts))
    begin = F.greatest("interval_start", "call_ts")
    end = F.least(F.col("interval_start") + step, F.col("end_ts"))
    change = F.explode(F.array(F.struct(begin.alias("t"), F.lit(1).alias("n")), F.struct(end.alias("t"), F.lit(-1).alias("n"))))
    length = F.timestamp_diff("MICROSECOND", begin, end) / 1e6
    changes = parts.select("interval_start", length.alias("seconds"), change.alias("c"))
    ends_here = F.when(F.col("c.n") < 0, F.col("seconds"))  # each part's length once
    changes = changes.groupBy("interval_start", F.col("c.t").alias("t")).agg(F.sum("c.n").alias("n"), F.sum(ends_here).alias("seconds"))
    so_far = Window.partitionBy("interval_start").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    load = changes.withColumn("at_once", F.sum("n").over(so_far)).groupBy("interval_start").agg(
        F.sum("seconds").alias("call_seconds"), F.max("at_once").alias("peak_calls")
    )

    staff = kept_intervals(intervals).where("stat_ts is not null").groupBy(_quarter_hour(F.col("stat_ts")).alias("interval_start"), "agent")
    staff = staff.agg(F.max("logged_capped").alias("logged")).groupBy("interval_start").agg(F.count("*").alias("agents"), F.sum("logged").alias("logged_seconds"))
    zero = {"call_seconds": 0.0, "peak_calls": 0, "agents": 0, "logged_seconds": 0.0}
    return load.join(staff, "interval_start", "full").select("interval_start", *[F.coalesce(c, F.lit(v)).alias(c) for c, v in zero.items()])
