"""The dashboard: fifteen chart series in three screens, refreshed for one
reporting date and published slot by slot.

Series are computed in long form ``(screen, metric, ord, label, value)``.
Publishing packs each slot into two parallel lists (labels, datasets) and
commits them to a :class:`VersionedTable`; the current dashboard is the
latest committed version of each slot, so refreshing one screen leaves the
others as they are and a failed run never blanks a slot.  The nested JSON
document is built from the current slots.

All fifteen metric plans are unioned and written by one job: Spark runs
their independent scans and shuffles together instead of one after another.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch import DEFAULT_AS_OF
from lendwatch.functions import as_date, day_label, day_start, is_blank, norm_in, percent_trunc, trailing_window
from lendwatch.functions.time import END_OF_DAY, END_OF_LAST_MINUTE
from lendwatch.operators import call_center as cc
from lendwatch.operators import payments as pay
from lendwatch.operators import portfolio as pf
from lendwatch.sources.tables import Relations
from lendwatch.sources.versioned import VersionedTable

SERIES_SCHEMA = "screen string, metric string, ord int, label string, value double"
SLOT_SCHEMA = "screen string, metric string, labels array<string>, datasets array<double>"


@dataclass(frozen=True)
class Slot:
    screen: str
    metric: str
    build: Callable[[Relations, dt.date], DataFrame]  # -> (metric, ord, label, value)


def _ordered_by(df: DataFrame, order: Column | list[Column], label: Column, value: Column) -> DataFrame:
    # Number the points of a series; a series has at most one row per day,
    # agent or horizon, so this global ordering runs over a handful of rows.
    keys = order if isinstance(order, list) else [order]
    return df.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("ord"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def _single(df: DataFrame, value: str) -> DataFrame:
    return df.select(F.lit(1).alias("ord"), F.col("label"), F.col(value).cast("double").alias("value"))


def _horizons(df: DataFrame, value: str) -> DataFrame:
    return _ordered_by(df, F.col("horizon"), F.col("label"), F.col(value))


def _iso(c: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd")


def loan_book(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """One pass over the loans for four slots: loans originated per day and
    open loans per effective day (two grouping sets) plus the rows of the
    global set carrying the past-due and charge-off counts.

    Every slot built from this plan shares its one scan and shuffle (Spark
    reuses the identical exchange across the union's branches).
    """
    cs = F.col("collection_start_ts")
    orig_in = trailing_window("origination_ts", as_of, 7, END_OF_DAY)
    eff_in = trailing_window("effective_ts", as_of, 7, END_OF_LAST_MINUTE) & norm_in("loan_status", pf.OPEN_STATUSES)
    charge_window = trailing_window(cs, as_of, 90, END_OF_DAY)
    status = F.col("loan_status")
    rows = loans.where(orig_in | eff_in | (cs >= day_start(as_of, 90))).select(
        F.when(orig_in, F.to_date("origination_ts")).alias("orig_date"),
        F.when(eff_in, F.to_date("effective_ts")).alias("eff_date"),
        orig_in.alias("originated"),
        eff_in.alias("open"),
        *[trailing_window(cs, as_of, h, None if h == 90 else END_OF_DAY).alias(f"w{h}") for h in pf.PAST_DUE_HORIZONS],
        (charge_window & status.isNotNull() & ~is_blank(status)).alias("counted"),
        (charge_window & norm_in(status, pf.CHARGED_OFF_STATUSES)).alias("charged"),
    )
    flags = ["originated", "open", *[f"w{h}" for h in pf.PAST_DUE_HORIZONS], "counted", "charged"]
    # One row that sets no flag, so the overall set has a row even when no
    # loan qualifies; it adds nothing to any count.
    guard = loans.sparkSession.range(1).select(
        F.lit(None).cast("date").alias("orig_date"), F.lit(None).cast("date").alias("eff_date"),
        *[F.lit(False).alias(f) for f in flags],
    )
    return rows.unionByName(guard).groupingSets([["orig_date"], ["eff_date"], []], "orig_date", "eff_date").agg(
        F.grouping_id().alias("gid"), *[F.count_if(F.col(f)).alias(f) for f in flags]
    )


# grouping_id of each set: a bit per grouping column left out, orig_date first.
_BY_ORIGINATION, _BY_EFFECTIVE, _OVERALL = 1, 2, 3


def _point(metric: str, k1: Column, k2: Column, label: Column, value: Column) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"), k1.cast("int").alias("k1"), k2.cast("date").alias("k2"),
        label.cast("string").alias("label"), value.cast("double").alias("value"),
    )


def _loan_book_points(r: Relations, d: dt.date) -> DataFrame:
    """Points of production, loans outstanding, loans past due and the
    charge-off rate, all from one pass over the loans and in one branch of
    the plan, so the loans are scanned and shuffled once."""
    book = loan_book(r.loans, d)
    gid, orig, eff = F.col("gid"), F.col("orig_date"), F.col("eff_date")
    none = F.lit(None)
    overall = [
        _point("number_of_loans_past_due", F.lit(i + 1), none, F.lit(pf.LOANS_PAST_DUE_LABELS[h]), F.col(f"w{h}"))
        for i, h in enumerate(pf.PAST_DUE_HORIZONS)
    ] + [_point("charged_off_percent", F.lit(1), none, F.lit(pf.CHARGED_OFF_LABEL), percent_trunc("charged", "counted"))]
    points = (
        F.when((gid == _BY_ORIGINATION) & orig.isNotNull(),
               F.array(_point("production", F.dayofmonth(orig), orig, day_label(orig), F.col("originated"))))
        .when((gid == _BY_EFFECTIVE) & eff.isNotNull(),
              F.array(_point("number_of_loans_outstanding", F.lit(0), eff, _iso("eff_date"), F.col("open"))))
        .when(gid == _OVERALL, F.array(*overall))
    )
    rows = book.select(F.inline(points))
    order = Window.partitionBy("metric").orderBy("k1", "k2")
    return rows.select("metric", F.row_number().over(order).cast("int").alias("ord"), "label", "value")


def new_store_loans(loans: DataFrame, borrowers: DataFrame, as_of: dt.date) -> DataFrame:
    """Loans at the two named stores whose client is new, in one aggregate:
    loans are reduced to per-client counts for both stores, joined once to
    the new clients, and summed."""
    key = pf.store_key()
    per_client = (
        loans.where(F.col("client_id").isNotNull())
        .where(key.isin([pf.STORE_LEAD_BUY.rstrip(" ").lower(), pf.STORE_ORGANIC.rstrip(" ").lower()]))
        .groupBy("client_id")
        .agg(
            F.count_if(key == F.lit(pf.STORE_LEAD_BUY.rstrip(" ").lower())).alias("st01"),
            F.count_if(key == F.lit(pf.STORE_ORGANIC.rstrip(" ").lower())).alias("st02"),
        )
    )
    new = borrowers.where(trailing_window("created_ts", as_of, 90, END_OF_DAY)).select("client_id")
    return per_client.join(new, "client_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("st01", "st02")]
    )


def _new_store_points(r: Relations, d: dt.date) -> DataFrame:
    totals = new_store_loans(r.loans, r.borrowers, d)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(1).alias("ord"), F.lit(pf.NEW_CUSTOMERS_LABEL).alias("label"),
                 F.col(c).cast("double").alias("value"))
        for m, c in (("newcustomers_st01", "st01"), ("newcustomers_st02", "st02"))
    ])))


def _one(metric: str, build: Callable[[Relations, dt.date], DataFrame]):
    """A builder of one metric's (ord, label, value) rows, tagged with it."""
    def tagged(r: Relations, d: dt.date) -> DataFrame:
        return build(r, d).select(F.lit(metric).alias("metric"), "ord", "label", "value")

    return tagged


_contact_time = _one("timeToContact", lambda r, d: _ordered_by(
    cc.time_to_contact(r.calls, d), F.col("call_date"), F.col("label"), F.col("avg_wait")))
_productivity = _one("productivity", lambda r, d: cc.agent_productivity(r.agent_intervals, d).select(
    F.col("rank").alias("ord"), F.col("agent").alias("label"), F.col("production").alias("value")))
_dollars_outstanding = _one("dollar_outstanding", lambda r, d: _ordered_by(
    pf.dollars_outstanding(r.loan_events, d), F.col("eff_date"), _iso("eff_date"), F.col("total")))
_new_customers = _one("newcustomers", lambda r, d: _single(pf.new_customers(r.borrowers, d), "customers"))
_dollars_past_due = _one("dollars_in_past_due", lambda r, d: _horizons(
    pf.dollars_past_due(r.loan_events, r.loans, d), "total"))
_returned = _one("returned_percent", lambda r, d: _single(pay.returned_percent(r.payments, d), "percent"))
_fpd = _one("fpd", lambda r, d: _single(pay.first_payment_default(r.payments, d), "loans"))


def _later_default_points(r: Relations, d: dt.date) -> DataFrame:
    """Second and third payment defaults from one aggregate over the shared
    (loan, status) groups, in one plan branch: separately, each would get
    its own copy of the pipeline once Catalyst prunes the column it does not
    use."""
    groups = pay.default_groups(r.payments)
    bad = pay.defaulting("status")
    w1 = trailing_window("t_after_first", d, 90, END_OF_DAY)
    w2 = trailing_window("t_after_second", d, 90, END_OF_DAY)
    totals = groups.agg(
        F.count_if(w1).alias("g1"), F.count_if(w1 & bad).alias("b1"),
        F.count_if(w2).alias("g2"), F.count_if(w2 & bad).alias("b2"),
    )
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(1).alias("ord"), F.lit(label).alias("label"),
                 F.when(F.col(g) > 0, F.col(b)).cast("double").alias("value"))
        for m, label, g, b in (("spd", pay.SPD_LABEL, "g1", "b1"), ("tpd", pay.TPD_LABEL, "g2", "b2"))
    ])))


# The fifteen slots.  Slots sharing a builder are computed by one plan
# branch (the loan book, the two store series, the later payment defaults).
SLOTS: tuple[Slot, ...] = (
    Slot("screen1", "timeToContact", _contact_time),
    Slot("screen2", "productivity", _productivity),
    Slot("screen2", "production", _loan_book_points),
    Slot("screen4", "number_of_loans_outstanding", _loan_book_points),
    Slot("screen4", "dollar_outstanding", _dollars_outstanding),
    Slot("screen4", "newcustomers", _new_customers),
    Slot("screen4", "newcustomers_st01", _new_store_points),
    Slot("screen4", "newcustomers_st02", _new_store_points),
    Slot("screen4", "number_of_loans_past_due", _loan_book_points),
    Slot("screen4", "dollars_in_past_due", _dollars_past_due),
    Slot("screen4", "returned_percent", _returned),
    Slot("screen4", "charged_off_percent", _loan_book_points),
    Slot("screen4", "fpd", _fpd),
    Slot("screen4", "spd", _later_default_points),
    Slot("screen4", "tpd", _later_default_points),
)

SCREENS = ("screen1", "screen2", "screen4")


def slots_for(screens: tuple[str, ...] | None = None, metrics: tuple[str, ...] | None = None) -> list[Slot]:
    chosen = [s for s in SLOTS if (screens is None or s.screen in screens) and (metrics is None or s.metric in metrics)]
    if not chosen:
        raise ValueError(f"no dashboard slot matches screens={screens} metrics={metrics}")
    return chosen


def dashboard_series(
    rel: Relations,
    as_of: dt.date | str = DEFAULT_AS_OF,
    screens: tuple[str, ...] | None = None,
    metrics: tuple[str, ...] | None = None,
) -> DataFrame:
    """Long-form points of the chosen slots (all fifteen by default).  Each
    builder runs once even when it serves several of the chosen slots."""
    d = as_date(as_of)
    chosen = slots_for(screens, metrics)
    builders: list = []
    for s in chosen:
        if s.build not in builders:
            builders.append(s.build)
    screen_of = {s.metric: s.screen for s in chosen}
    parts = [b(rel, d) for b in builders]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    screen = F.coalesce(*[F.when(F.col("metric") == m, F.lit(sc)) for m, sc in screen_of.items()])
    return out.where(F.col("metric").isin(list(screen_of))).select(
        screen.alias("screen"), "metric", "ord", "label", "value"
    )


def slot_keys(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    """The (screen, metric) keys being replaced: a fixed list of slot names."""
    return spark.createDataFrame([(s.screen, s.metric) for s in slots], "screen string, metric string")


def pack_series(series: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per slot in ``keys``: labels and datasets in ``ord`` order,
    NULL values kept in place; a slot without points gets two empty lists.

    Each slot holds at most one point per day, agent or horizon, so
    collecting its points stays small.
    """
    points = series.groupBy("screen", "metric").agg(
        F.array_sort(F.collect_list(F.struct("ord", "label", "value"))).alias("pts")
    )
    return keys.join(points, ["screen", "metric"], "left").select(
        "screen",
        "metric",
        F.coalesce(F.transform("pts", lambda p: p["label"]), F.array().cast("array<string>")).alias("labels"),
        F.coalesce(F.transform("pts", lambda p: p["value"]), F.array().cast("array<double>")).alias("datasets"),
    )


def unpack_slots(slots: DataFrame) -> DataFrame:
    """Long-form points of packed slots; empty slots give no rows."""
    return slots.select(
        "screen",
        "metric",
        F.posexplode(F.arrays_zip(F.col("labels").alias("label"), F.col("datasets").alias("value"))).alias("i", "p"),
    ).select(
        "screen",
        "metric",
        (F.col("i") + 1).cast("int").alias("ord"),
        F.col("p.label").alias("label"),
        F.col("p.value").cast("double").alias("value"),
    )


class DashboardStore:
    """The published dashboard: committed slot versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.slots = VersionedTable(spark, f"{self.root}/slots")

    def replace(self, packed: DataFrame, note: str = "") -> str:
        """Commit new series for the slots present in ``packed``.

        Each version is partitioned by slot and its marker lists the slots
        it replaces, so reading the current dashboard touches only the
        newest version of each slot however many refreshes have run.
        """
        rows = packed.select("screen", "metric", "labels", "datasets").withColumn(
            "slot", F.concat_ws(".", "screen", "metric")
        )
        slots = [r["slot"] for r in rows.select("slot").distinct().collect()]
        return self.slots.commit(rows, partition_by=("slot",), note=note, parts=slots)

    def current(self) -> DataFrame:
        """The latest committed series of every published slot."""
        rows = self.slots.read_latest_parts("slot")
        if rows is None:
            return self.spark.createDataFrame([], SLOT_SCHEMA)
        return rows.select("screen", "metric", "labels", "datasets")

    def write_document(self, path: str | None = None) -> str:
        """Write the nested JSON document of the current slots as one text
        file under a new folder, and return that folder."""
        target = path or f"{self.root}/documents/{self.slots.latest_version()}"
        dashboard_document(self.current()).coalesce(1).write.mode("errorifexists").text(target)
        return target


def dashboard_document(slots: DataFrame) -> DataFrame:
    """One row: the JSON object screen -> metric -> {labels, datasets}."""
    per_screen = slots.groupBy("screen").agg(
        F.map_from_entries(
            F.collect_list(F.struct("metric", F.struct("labels", "datasets")))
        ).alias("metrics")
    )
    return per_screen.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("screen", "metrics")))).alias("document")
    )


def refresh(
    spark: SparkSession,
    rel: Relations,
    store_root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    screens: tuple[str, ...] | None = None,
    metrics: tuple[str, ...] | None = None,
    write_document: bool = True,
) -> DashboardStore:
    """Compute the chosen slots for ``as_of``, replace them in the store
    (others untouched) and rewrite the document.  Rerunning with the same
    ``as_of`` publishes the same series."""
    chosen = slots_for(screens, metrics)
    packed = pack_series(dashboard_series(rel, as_of, screens, metrics), slot_keys(spark, chosen))
    store = DashboardStore(spark, store_root)
    store.replace(packed, note=f"as_of={as_of}")
    if write_document:
        store.write_document()
    return store


def published_series(store: DashboardStore, screens: tuple[str, ...] | None = None) -> DataFrame:
    """Long-form points of the current store, optionally for some screens."""
    cur = store.current()
    if screens is not None:
        cur = cur.where(F.col("screen").isin(list(screens)))
    return unpack_slots(cur)


# Checks ------------------------------------------------------------------

COUNT_SERIES = (
    "production",
    "number_of_loans_outstanding",
    "newcustomers",
    "newcustomers_st01",
    "newcustomers_st02",
    "number_of_loans_past_due",
    "fpd",
    "spd",
    "tpd",
)
SINGLE_ROW_SERIES = (
    "newcustomers",
    "newcustomers_st01",
    "newcustomers_st02",
    "returned_percent",
    "charged_off_percent",
    "fpd",
    "spd",
    "tpd",
)
PAST_DUE_SERIES = ("number_of_loans_past_due", "dollars_in_past_due")
DATE_SERIES = ("timeToContact", "production", "number_of_loans_outstanding", "dollar_outstanding")
PERCENT_SERIES = ("returned_percent", "charged_off_percent")


def dashboard_checks(series: DataFrame) -> DataFrame:
    """Laws every refresh keeps, one row each: (check, passed)."""
    one_date = series.withColumn("as_of", F.lit(0))
    asked = series.sparkSession.createDataFrame([(0,)], "as_of int")
    return history_checks(one_date, asked).select("check", "passed")


def history_checks(series: DataFrame, dates: DataFrame) -> DataFrame:
    """The laws for each of ``dates`` (as_of) over the series of that date:
    (as_of, check, points, passed), six rows a date, also for one without series.

    Points are first reduced to one row per date and metric (its size and its
    violations), then to the verdicts.
    """
    m, v = F.col("metric"), F.col("value")
    prev = F.lag("value").over(Window.partitionBy("as_of", "metric").orderBy("ord"))
    per_metric = (
        series.withColumn("prev", prev)
        .groupBy("as_of", "metric")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(v < F.col("prev")).alias("shrinks"),
            F.count_if((v < 0) | (v > 100)).alias("outside_percent"),
            F.count_if(v < 0).alias("negative"),
        )
    )
    laws = {
        "past_due_counts_grow": (("number_of_loans_past_due",), F.col("shrinks") > 0, 0),
        "percents_in_range": (PERCENT_SERIES, F.col("outside_percent") > 0, 0),
        "counts_not_negative": (COUNT_SERIES, F.col("negative") > 0, 0),
        "single_rows": (SINGLE_ROW_SERIES, F.col("n") == 1, len(SINGLE_ROW_SERIES)),
        "horizons_complete": (PAST_DUE_SERIES, F.col("n") == 4, len(PAST_DUE_SERIES)),
        "week_dates": (DATE_SERIES, F.col("n") > 8, 0),
    }
    found = []
    for i, (metrics, counted, _) in enumerate(laws.values()):
        named = m.isin(list(metrics))
        found += [F.count_if(named & counted).alias(f"hits{i}"), F.sum(F.when(named, F.col("n"))).alias(f"points{i}")]
    verdicts = dates.join(per_metric.groupBy("as_of").agg(*found), "as_of", "left")
    rows = [
        F.struct(
            F.lit(name).alias("check"),
            F.coalesce(f"points{i}", F.lit(0)).alias("points"),
            (F.coalesce(f"hits{i}", F.lit(0)) == right).alias("passed"),
        )
        for i, (name, (_, _, right)) in enumerate(laws.items())
    ]
    return verdicts.select("as_of", F.inline(F.array(*rows)))
