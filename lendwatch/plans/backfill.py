"""Dashboard series for every reporting date in a range, in one plan.

A single refresh filters rows to a trailing window of one date.  For a range
of dates the same rows would be read once per date; instead every metric is
reduced first to small per-day aggregates (split by whether a row lies after
the window's end time on its own day), and each daily aggregate is then
fanned out to the reporting dates whose window contains that day: at most
``n + 1`` dates for an ``n``-day window.  The fan-out runs over days, not
rows, so a backfill of any length costs about one pass over the tables.

Each date's rows equal :func:`lendwatch.plans.dashboard.dashboard_series`
for that date.  Dates are independent: a date's rows never depend on which
other dates are in the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.functions import as_date, day_label, norm_in
from lendwatch.operators import call_center as cc
from lendwatch.operators import payments as pay
from lendwatch.operators import portfolio as pf
from lendwatch.sources.tables import Relations
from lendwatch.sources.versioned import VersionedTable

DAY_END = 86399  # 23:59:59
LAST_MINUTE = 86340  # 23:59:00


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def _after(ts_col: str, cut_seconds: int) -> Column:
    """1 when the row lies after ``cut_seconds`` on its own day, else 0."""
    return (_seconds_of_day(F.col(ts_col)) > F.lit(cut_seconds)).cast("int")


class Range:
    """The reporting dates of a backfill."""

    def __init__(self, spark: SparkSession, first: dt.date, last: dt.date):
        self.spark, self.first, self.last = spark, first, last

    def calendar(self) -> DataFrame:
        return self.spark.range(1).select(
            F.explode(F.sequence(F.lit(self.first), F.lit(self.last))).alias("as_of")
        )

    def fan_out(self, daily: DataFrame, day: str, lo: Column | int, hi: Column | int | None) -> DataFrame:
        """Each daily row contributes to reporting dates ``day + lo`` through
        ``day + hi`` (``hi=None``: no upper offset), within the range."""
        c = F.col(day)
        start = F.greatest(F.date_add(c, lo if isinstance(lo, Column) else F.lit(lo)), F.lit(self.first))
        stop = F.lit(self.last) if hi is None else F.least(F.date_add(c, F.lit(hi)), F.lit(self.last))
        if hi is None:
            start = F.lit(self.first)
        return daily.where(start <= stop).withColumn("as_of", F.explode(F.sequence(start, stop)))


def _points(df: DataFrame, screen: str, metric: str, order: list[Column], label: Column, value: Column) -> DataFrame:
    w = Window.partitionBy("as_of").orderBy(*order)
    return df.select(
        "as_of",
        F.lit(screen).alias("screen"),
        F.lit(metric).alias("metric"),
        F.row_number().over(w).cast("int").alias("ord"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def _single(df: DataFrame, rng: Range, metric: str, label: str, value: Column, default) -> DataFrame:
    """One point per reporting date; dates without contributions get ``default``."""
    full = rng.calendar().join(df, "as_of", "left")
    v = value if default is None else F.coalesce(value, F.lit(default))
    return full.select(
        "as_of", F.lit("screen4").alias("screen"), F.lit(metric).alias("metric"), F.lit(1).alias("ord"),
        F.lit(label).alias("label"), v.cast("double").alias("value"),
    )


def _horizon_grid(rng: Range, labels: dict[int, str]) -> DataFrame:
    return rng.calendar().select(
        "as_of",
        F.inline(F.array(*[F.struct(F.lit(h).alias("horizon"), F.lit(labels[h]).alias("label")) for h in labels])),
    )


# Series ------------------------------------------------------------------------


def time_to_contact(rel: Relations, rng: Range, days: int = 7) -> DataFrame:
    kept = cc.contact_calls(rel.calls).select(
        F.to_date("call_ts").alias("day"), (_seconds_of_day(F.col("call_ts")) == 0).alias("midnight"), "v"
    )
    daily = kept.groupBy("day", "midnight").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
    # A day's calls count for the following days; its midnight calls also
    # for the day itself, whose window ends at 00:00:00.
    spread = rng.fan_out(daily, "day", F.when(F.col("midnight"), 0).otherwise(1), days)
    per_day = spread.groupBy("as_of", "day").agg((F.sum("s") / F.sum("n")).alias("avg"))
    return _points(per_day, "screen1", "timeToContact", [F.col("day")], day_label("day"), F.bround("avg", 0))


def productivity(rel: Relations, rng: Range, days: int = 7) -> DataFrame:
    vals = cc.kept_intervals(rel.agent_intervals).select(
        "agent", F.to_date("stat_ts").alias("day"), _after("stat_ts", DAY_END).alias("late"),
        "logged_capped", "occupation_capped",
    )
    daily = vals.groupBy("agent", "day", "late").agg(
        F.sum("logged_capped").alias("l"), F.sum("occupation_capped").alias("o")
    )
    spread = rng.fan_out(daily, "day", F.col("late"), days)
    per_agent = spread.groupBy("as_of", "agent").agg(F.sum("l").alias("l"), F.sum("o").alias("o")).select(
        "as_of", "agent", F.bround(F.coalesce(F.col("o") * 100 / F.col("l"), F.lit(0.0)), 0).alias("production")
    )
    return _points(per_agent, "screen2", "productivity", [F.col("production").desc(), F.col("agent")],
                   F.col("agent"), F.col("production"))


def production(rel: Relations, rng: Range, days: int = 7) -> DataFrame:
    daily = rel.loans.select(F.to_date("origination_ts").alias("day"), _after("origination_ts", DAY_END).alias("late")) \
        .groupBy("day", "late").agg(F.count(F.lit(1)).alias("n"))
    per_day = rng.fan_out(daily, "day", F.col("late"), days).groupBy("as_of", "day").agg(F.sum("n").alias("n"))
    return _points(per_day, "screen2", "production", [F.dayofmonth("day"), F.col("day")], day_label("day"), F.col("n"))


def _outstanding(df: DataFrame, value: Column, rng: Range, metric: str, days: int = 7) -> DataFrame:
    daily = (
        df.where(F.col("effective_ts").isNotNull() & norm_in("loan_status", pf.OPEN_STATUSES))
        .select(F.to_date("effective_ts").alias("day"), _after("effective_ts", LAST_MINUTE).alias("late"),
                value.alias("x"))
        .groupBy("day", "late")
        .agg(F.sum("x").alias("x"))
    )
    per_day = rng.fan_out(daily, "day", F.col("late"), days).groupBy("as_of", "day").agg(F.sum("x").alias("x"))
    return _points(per_day, "screen4", metric, [F.col("day")], F.date_format("day", "yyyy-MM-dd"), F.col("x"))


def _created_within(rng: Range, df: DataFrame, ts: str, weight: Column, days: int = 90) -> DataFrame:
    daily = df.select(F.to_date(ts).alias("day"), _after(ts, DAY_END).alias("late"), weight.alias("w")) \
        .where(F.col("day").isNotNull()).groupBy("day", "late").agg(F.sum("w").alias("w"))
    return rng.fan_out(daily, "day", F.col("late"), days).groupBy("as_of").agg(F.sum("w").alias("w"))


def new_customers(rel: Relations, rng: Range) -> DataFrame:
    counts = _created_within(rng, rel.borrowers, "created_ts", F.lit(1))
    return _single(counts, rng, "newcustomers", pf.NEW_CUSTOMERS_LABEL, F.col("w"), 0)


def new_customers_at_store(rel: Relations, rng: Range, store: str, metric: str) -> DataFrame:
    per_client = (
        rel.loans.where(pf.store_key() == F.lit(store.rstrip(" ").lower()))
        .where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_client.join(rel.borrowers.select("client_id", "created_ts"), "client_id")
    counts = _created_within(rng, joined, "created_ts", F.col("n"))
    return _single(counts, rng, metric, pf.NEW_CUSTOMERS_LABEL, F.col("w"), 0)


def loans_past_due(rel: Relations, rng: Range) -> DataFrame:
    daily = rel.loans.where(F.col("collection_start_ts").isNotNull()).select(
        F.to_date("collection_start_ts").alias("day"), _after("collection_start_ts", DAY_END).alias("late")
    ).groupBy("day", "late").agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for h in pf.PAST_DUE_HORIZONS:
        hi_open = h == 90
        spread = rng.fan_out(daily, "day", 0 if hi_open else F.col("late"), h)
        if hi_open:
            # From 90 days ago on, with no upper bound: later starts count too.
            spread = daily.where(F.date_add("day", F.lit(h)) >= F.lit(rng.first)).withColumn(
                "as_of", F.explode(F.sequence(F.lit(rng.first), F.least(F.date_add("day", F.lit(h)), F.lit(rng.last))))
            )
        parts.append(spread.groupBy("as_of").agg(F.sum("n").alias("n")).withColumn("horizon", F.lit(h)))
    sums = parts[0]
    for p in parts[1:]:
        sums = sums.unionByName(p)
    grid = _horizon_grid(rng, pf.LOANS_PAST_DUE_LABELS).join(sums, ["as_of", "horizon"], "left")
    return _points(grid, "screen4", "number_of_loans_past_due", [F.col("horizon")], F.col("label"),
                   F.coalesce(F.col("n"), F.lit(0)))


def dollars_past_due(rel: Relations, rng: Range) -> DataFrame:
    per_loan = rel.loan_events.groupBy("loan_id").agg(F.sum("outstanding_total").alias("t"))
    daily = (
        rel.loans.where(F.col("collection_start_ts").isNotNull())
        .select("loan_id", F.to_date("collection_start_ts").alias("day"),
                _after("collection_start_ts", DAY_END).alias("late"))
        .join(per_loan, "loan_id")
        .groupBy("day", "late")
        .agg(F.sum("t").alias("t"))
    )
    parts = [
        rng.fan_out(daily, "day", F.col("late"), h).groupBy("as_of").agg(F.sum("t").alias("t")).withColumn("horizon", F.lit(h))
        for h in pf.PAST_DUE_HORIZONS
    ]
    sums = parts[0]
    for p in parts[1:]:
        sums = sums.unionByName(p)
    labels = {h: pf.DOLLARS_PAST_DUE_LABEL.format(h) for h in pf.PAST_DUE_HORIZONS}
    grid = _horizon_grid(rng, labels).join(sums, ["as_of", "horizon"], "left")
    return _points(grid, "screen4", "dollars_in_past_due", [F.col("horizon")], F.col("label"), F.col("t"))


def _windowed_counts(df: DataFrame, ts: str, rng: Range, aggs: dict[str, Column], days: int = 90) -> DataFrame:
    daily = df.where(F.col(ts).isNotNull()).withColumn("day", F.to_date(ts)).withColumn("late", _after(ts, DAY_END)) \
        .groupBy("day", "late").agg(*[c.alias(k) for k, c in aggs.items()])
    spread = rng.fan_out(daily, "day", F.col("late"), days)
    return rng.calendar().join(spread.groupBy("as_of").agg(*[F.sum(k).alias(k) for k in aggs]), "as_of", "left")


def returned_percent(rel: Relations, rng: Range) -> DataFrame:
    returned, settled = pay.returned_counts(F.col("payment_status"))
    sums = _windowed_counts(rel.payments, "effective_ts", rng, {"r": returned, "s": settled})
    return _single(sums, rng, "returned_percent", pay.RETURNED_LABEL,
                   pay.percent_trunc(F.coalesce("r", F.lit(0)), F.coalesce("s", F.lit(0))), None)


def charged_off_percent(rel: Relations, rng: Range) -> DataFrame:
    status = F.col("loan_status")
    counted = F.count_if(status.isNotNull() & (F.rtrim(status) != ""))
    charged = F.count_if(norm_in(status, pf.CHARGED_OFF_STATUSES))
    sums = _windowed_counts(rel.loans, "collection_start_ts", rng, {"d": counted, "c": charged})
    return _single(sums, rng, "charged_off_percent", pf.CHARGED_OFF_LABEL,
                   pay.percent_trunc(F.coalesce("c", F.lit(0)), F.coalesce("d", F.lit(0))), None)


def payment_defaults(rel: Relations, rng: Range) -> list[DataFrame]:
    per_loan = pay.per_loan_debits(rel.payments)
    fpd_hits = per_loan.where(F.col("first_default") == F.col("d1"))
    fpd = _windowed_counts(fpd_hits, "d1", rng, {"n": F.count(F.lit(1))})
    out = [_single(fpd, rng, "fpd", pay.FPD_LABEL, F.col("n"), 0)]
    groups = pay.default_groups(rel.payments)
    for metric, label, time_col in (("spd", pay.SPD_LABEL, "t_after_first"), ("tpd", pay.TPD_LABEL, "t_after_second")):
        sums = _windowed_counts(
            groups, time_col, rng,
            {"bad": F.count_if(pay.defaulting("status")), "g": F.count(F.lit(1))},
        )
        value = F.when(F.coalesce(F.col("g"), F.lit(0)) > 0, F.coalesce(F.col("bad"), F.lit(0)))
        out.append(_single(sums, rng, metric, label, value, None))
    return out


def backfill_series(rel: Relations, spark: SparkSession, first, last) -> DataFrame:
    """Long-form dashboard points, tagged with ``as_of``, for every date from
    ``first`` to ``last`` inclusive."""
    rng = Range(spark, as_date(first), as_date(last))
    parts = [
        time_to_contact(rel, rng),
        productivity(rel, rng),
        production(rel, rng),
        _outstanding(rel.loans, F.lit(1), rng, "number_of_loans_outstanding"),
        _outstanding(rel.loan_events, F.col("outstanding_principal"), rng, "dollar_outstanding"),
        new_customers(rel, rng),
        new_customers_at_store(rel, rng, pf.STORE_LEAD_BUY, "newcustomers_st01"),
        new_customers_at_store(rel, rng, pf.STORE_ORGANIC, "newcustomers_st02"),
        loans_past_due(rel, rng),
        dollars_past_due(rel, rng),
        returned_percent(rel, rng),
        charged_off_percent(rel, rng),
        *payment_defaults(rel, rng),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("as_of", "screen", "metric", "ord", "label", "value")


def backfill(
    spark: SparkSession, rel: Relations, root: str, first, last, rerun: list | None = None
) -> VersionedTable:
    """Write one partition per reporting date.  Dates already written are
    skipped unless listed in ``rerun``, whose partitions are replaced; the
    other dates stay as they are."""
    table = VersionedTable(spark, root)
    first, last = as_date(first), as_date(last)
    wanted = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    done = set()
    if table.exists():
        done = {
            r["part"] for r in table.commits().select(F.explode("parts").alias("part")).distinct().collect()
        }
    redo = {as_date(d) for d in (rerun or [])}
    todo = [d for d in wanted if d.isoformat() not in done or d in redo]
    if not todo:
        return table
    rows = backfill_series(rel, spark, min(todo), max(todo)).where(F.col("as_of").isin(todo))
    table.commit(rows.repartition("as_of"), partition_by=("as_of",), note="backfill",
                 parts=[d.isoformat() for d in todo])
    return table


def backfilled(table: VersionedTable) -> DataFrame:
    rows = table.read_latest_parts("as_of")
    return rows.select(F.col("as_of").cast("date").alias("as_of"), "screen", "metric", "ord", "label", "value")
