"""Loan-book metrics: production, outstanding loans and dollars, new
customers, past-due horizons and the charge-off rate.

Joins never force a broadcast: loans and borrowers both grow with the book.
Where one side can be reduced first (loans per client, history per loan)
it is aggregated before the join so partial aggregation absorbs hot keys
such as the house account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch import DEFAULT_AS_OF
from lendwatch.functions import (
    as_date,
    day_end,
    day_label,
    day_start,
    is_blank,
    month_start,
    norm,
    norm_in,
    percent_trunc,
    trailing_window,
    within_days,
)
from lendwatch.functions.numbers import SKETCH_LG_K, distinct_estimate
from lendwatch.functions.time import END_OF_DAY, END_OF_LAST_MINUTE

# Statuses of a loan that still carries a balance.
OPEN_STATUSES = (
    "New Loan",
    "Pending Collection",
    "Pending Paid Off",
    "Returned Item Pending Paid Off",
    "Returned Item",
)
# Statuses that count as charged off or returned in the charge-off rate.
CHARGED_OFF_STATUSES = ("Returned Item", "Returned Item Paid Off", "Charged Off")

# The two stores with their own new-customer series; the lead-buying store's
# name carries one leading space in the source.
STORE_LEAD_BUY = " ST01-LeadBuy-ELW"
STORE_ORGANIC = "ST02-Organic-ELW"

# Past-due horizons in days, with the labels of the two past-due series.
PAST_DUE_HORIZONS = (10, 30, 60, 90)
LOANS_PAST_DUE_LABELS = {10: "1 - 10 days", 30: "1 - 30 days", 60: "1 - 60 days", 90: "90 days"}
DOLLARS_PAST_DUE_LABEL = "$ Past Due {} days"

# Disjoint age buckets (lowest age, label) for the aging report; the last
# bucket is open above.
AGING_BUCKETS = ((0, "0-10"), (11, "11-30"), (31, "31-60"), (61, "61-90"), (91, "over 90"))

NEW_CUSTOMERS_LABEL = "New customers count"
CHARGED_OFF_LABEL = "Percent of Charged Off"


def last_months(as_of, months: int) -> list[dt.date]:
    """First days of the ``months`` calendar months ending with ``as_of``'s."""
    d = as_date(as_of)
    y, m = d.year, d.month
    starts = []
    for _ in range(months):
        starts.append(dt.date(y, m, 1))
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return sorted(starts)


def _rows(*structs: Column) -> Column:
    """Rows from a fixed list of structs; used with ``inline`` to turn one
    aggregated row into a labelled series (NULLs kept)."""
    return F.inline(F.array(*structs))


def store_key(c: Column | str = "store_name") -> Column:
    """Store as the sources compare it: lower case, trailing spaces removed,
    leading spaces kept."""
    return norm(c)


def loan_production(loans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Loans originated per day in ``W(days)``; ``ord`` follows the day of
    month, so a new month's first days come before the previous month's
    last ones.  The ordering runs over at most ``days + 1`` rows."""
    per_day = (
        loans.where(trailing_window("origination_ts", as_of, days, END_OF_DAY))
        .groupBy(F.to_date("origination_ts").alias("orig_date"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    order = Window.orderBy(F.dayofmonth("orig_date"), F.col("orig_date"))
    return per_day.select(
        "orig_date",
        day_label("orig_date").alias("label"),
        "loans",
        F.row_number().over(order).cast("int").alias("ord"),
    )


def loans_outstanding(loans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Loans with an open current status, per effective date in the last
    week (window ends at 23:59:00)."""
    return (
        loans.where(trailing_window("effective_ts", as_of, days, END_OF_LAST_MINUTE))
        .where(norm_in("loan_status", OPEN_STATUSES))
        .groupBy(F.to_date("effective_ts").alias("eff_date"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def dollars_outstanding(history: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Exact sum of outstanding principal of open-status history entries,
    per effective date in the last week (window ends at 23:59:00)."""
    return (
        within_days(history, "effective_ts", as_of, days, END_OF_LAST_MINUTE, "eff_date")
        .where(norm_in("loan_status", OPEN_STATUSES))
        .groupBy(F.to_date("effective_ts").alias("eff_date"))
        .agg(F.sum("outstanding_principal").cast("decimal(28,2)").alias("total"))
    )


def new_customers(borrowers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Clients created in ``W(days)``: exactly one row."""
    return borrowers.where(trailing_window("created_ts", as_of, days, END_OF_DAY)).agg(
        F.lit(NEW_CUSTOMERS_LABEL).alias("label"), F.count(F.lit(1)).alias("customers")
    )


def _new_clients(borrowers: DataFrame, as_of, days: int) -> DataFrame:
    return borrowers.where(trailing_window("created_ts", as_of, days, END_OF_DAY)).select("client_id")


def new_customer_loans_at_store(
    loans: DataFrame,
    borrowers: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    store: str = STORE_LEAD_BUY,
    days: int = 90,
) -> DataFrame:
    """Loans at ``store`` whose client was created in ``W(days)``.  Counts
    loans, not clients.  Loans are reduced to a count per client before the
    join, so a client with very many loans is one row."""
    per_client = (
        loans.where(store_key() == F.lit(store.rstrip(" ").lower()))
        .where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_client.join(_new_clients(borrowers, as_of, days), "client_id")
    return joined.agg(
        F.lit(NEW_CUSTOMERS_LABEL).alias("label"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("loans"),
    )


def new_customers_st01(loans, borrowers, as_of=DEFAULT_AS_OF):
    return new_customer_loans_at_store(loans, borrowers, as_of, STORE_LEAD_BUY)


def new_customers_st02(loans, borrowers, as_of=DEFAULT_AS_OF):
    return new_customer_loans_at_store(loans, borrowers, as_of, STORE_ORGANIC)


def loans_past_due(loans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Loans whose collections started within 10, 30 and 60 days, and from
    90 days ago on with no upper bound.  One pass over the loans, four rows
    whatever the data; counts never decrease with the horizon."""
    cs = F.col("collection_start_ts")
    counts = loans.where(cs >= day_start(as_of, max(PAST_DUE_HORIZONS))).agg(
        *[
            F.count_if(
                trailing_window(cs, as_of, h, None if h == 90 else END_OF_DAY)
            ).alias(f"h{h}")
            for h in PAST_DUE_HORIZONS
        ]
    )
    return counts.select(
        _rows(
            *[
                F.struct(
                    F.lit(h).alias("horizon"),
                    F.lit(LOANS_PAST_DUE_LABELS[h]).alias("label"),
                    F.col(f"h{h}").alias("loans"),
                )
                for h in PAST_DUE_HORIZONS
            ]
        )
    )


def dollars_past_due(history: DataFrame, loans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Exact sum of outstanding totals over every history entry of loans
    whose collections started within 10, 30, 60 or 90 days.

    Only loans inside the widest horizon reach the join; Spark chooses a
    broadcast or a sort-merge join at run time from their measured size and
    splits a hot loan's history with adaptive skew handling.
    """
    widest = max(PAST_DUE_HORIZONS)
    starts = loans.where(trailing_window("collection_start_ts", as_of, widest, END_OF_DAY)).select(
        "loan_id", "collection_start_ts"
    )
    joined = history.select("loan_id", "outstanding_total").join(starts, "loan_id")
    cs = F.col("collection_start_ts")
    sums = joined.agg(
        *[
            F.sum(F.when(cs >= day_start(as_of, h), F.col("outstanding_total")))
            .cast("decimal(28,2)")
            .alias(f"h{h}")
            for h in PAST_DUE_HORIZONS
        ]
    )
    return sums.select(
        _rows(
            *[
                F.struct(
                    F.lit(h).alias("horizon"),
                    F.lit(DOLLARS_PAST_DUE_LABEL.format(h)).alias("label"),
                    F.col(f"h{h}").alias("total"),
                )
                for h in PAST_DUE_HORIZONS
            ]
        )
    )


def _charged_off_counts(status: Column) -> tuple[Column, Column]:
    counted = F.count_if(status.isNotNull() & ~is_blank(status))
    charged = F.count_if(norm_in(status, CHARGED_OFF_STATUSES))
    return counted, charged


def charged_off_percent(loans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Share of loans in collections over ``W(days)`` whose status is a
    returned or charged-off one, among those with a non-empty status,
    truncated to a whole percent."""
    counted, charged = _charged_off_counts(F.col("loan_status"))
    return (
        loans.where(trailing_window("collection_start_ts", as_of, days, END_OF_DAY))
        .agg(counted.alias("d"), charged.alias("c"))
        .select(F.lit(CHARGED_OFF_LABEL).alias("label"), percent_trunc("c", "d").alias("percent"))
    )


def charged_off_percent_by_month(loans: DataFrame) -> DataFrame:
    """The charge-off rate per calendar month in which collections started."""
    counted, charged = _charged_off_counts(F.col("loan_status"))
    return (
        loans.where(F.col("collection_start_ts").isNotNull())
        .groupBy(month_start("collection_start_ts").alias("month"))
        .agg(counted.alias("counted"), charged.alias("charged"))
        .withColumn("percent", percent_trunc("charged", "counted"))
    )


def loan_production_by_store(loans: DataFrame) -> DataFrame:
    """Loans and exact principal per origination date and store."""
    return loans.groupBy(
        F.to_date("origination_ts").alias("orig_date"), store_key().alias("store")
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("principal").cast("decimal(28,2)").alias("principal"),
    )


def new_customers_by_store(
    loans: DataFrame, borrowers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Distinct new clients (created in ``W(days)``) holding a loan at each
    store, and those clients' loans there."""
    per_client_store = (
        loans.where(F.col("client_id").isNotNull())
        .groupBy("client_id", store_key().alias("store"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_client_store.join(_new_clients(borrowers, as_of, days), "client_id")
    return joined.groupBy("store").agg(
        F.count_distinct("client_id").alias("customers"),
        F.sum("n").cast("bigint").alias("loans"),
    )


def store_name_audit(loans: DataFrame) -> DataFrame:
    """Each raw store name, its loans, and whether the two named store
    metrics select it."""

    def matches(store: str) -> Column:
        return F.coalesce(store_key() == F.lit(store.rstrip(" ").lower()), F.lit(False))

    return (
        loans.groupBy("store_name")
        .agg(F.count(F.lit(1)).alias("loans"))
        .withColumn("matches_st01", matches(STORE_LEAD_BUY))
        .withColumn("matches_st02", matches(STORE_ORGANIC))
    )


def status_distribution(loans: DataFrame) -> DataFrame:
    """Loans per status as the source compares statuses, with the open flag."""
    open_keys = [s.lower() for s in OPEN_STATUSES]
    return (
        loans.groupBy(norm("loan_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("loans"))
        .withColumn("is_open", F.coalesce(F.col("status").isin(open_keys), F.lit(False)))
    )


def client_loan_counts(loans: DataFrame) -> DataFrame:
    """Per client: loans held, first and last origination, repeat flag."""
    return (
        loans.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.min("origination_ts").alias("first_origination_ts"),
            F.max("origination_ts").alias("last_origination_ts"),
        )
        .withColumn("repeat", F.col("loans") >= 2)
    )


def new_customers_by_month(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Clients created per calendar month, and how many of them borrowed."""
    borrowing = (
        loans.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.lit(True).alias("has_loan"))
    )
    return (
        borrowers.where(F.col("created_ts").isNotNull())
        .select("client_id", month_start("created_ts").alias("month"))
        .join(borrowing, "client_id", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.coalesce(F.col("has_loan"), F.lit(False))).alias("borrowing"),
        )
    )


def past_due_by_store(loans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per store with loans, loans whose collections started within each of
    10, 30, 60 and 90 days (all bounded at ``as_of`` 23:59:59)."""
    cs = F.col("collection_start_ts")
    per_store = loans.groupBy(store_key().alias("store")).agg(
        *[F.count_if(trailing_window(cs, as_of, h, END_OF_DAY)).alias(f"h{h}") for h in PAST_DUE_HORIZONS]
    )
    return per_store.select(
        "store",
        _rows(*[F.struct(F.lit(h).alias("horizon"), F.col(f"h{h}").alias("loans")) for h in PAST_DUE_HORIZONS]),
    )


def past_due_aging_buckets(loans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Loans in collections split into disjoint buckets of days since
    collections started, with their exact principal.  Five rows always."""
    age = F.datediff(F.lit(as_date(as_of)), F.to_date("collection_start_ts"))
    aged = loans.where(F.col("collection_start_ts").isNotNull()).select(age.alias("age"), "principal").where(
        F.col("age") >= 0
    )
    bounds = [lo for lo, _ in AGING_BUCKETS] + [None]
    aggs = []
    for i, (lo, _) in enumerate(AGING_BUCKETS):
        hi = bounds[i + 1]
        inside = (F.col("age") >= lo) if hi is None else ((F.col("age") >= lo) & (F.col("age") < hi))
        aggs.append(F.count_if(inside).alias(f"n{lo}"))
        aggs.append(F.sum(F.when(inside, F.col("principal"))).cast("decimal(28,2)").alias(f"p{lo}"))
    return aged.agg(*aggs).select(
        _rows(
            *[
                F.struct(
                    F.lit(lo).alias("lo"),
                    F.lit(label).alias("bucket"),
                    F.col(f"n{lo}").alias("loans"),
                    F.col(f"p{lo}").alias("principal"),
                )
                for lo, label in AGING_BUCKETS
            ]
        )
    )


def approx_customers_by_store(loans: DataFrame, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Per store, a sketch estimate of distinct borrowing clients and the
    exact number of loans."""
    return loans.groupBy(store_key().alias("store")).agg(
        distinct_estimate("client_id", lg_config_k).alias("customers"),
        F.count(F.lit(1)).alias("loans"),
    )


def return_customer_count(loans: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """For each of the last ``months`` calendar months up to ``as_of``: the
    distinct clients with a loan whose collections started that month, and
    how many of them are returning customers, i.e. borrowed before that
    loan was originated.

    Both sides are reduced before they meet: a client's first origination to
    one row, the loans in collections to the latest origination per month.
    So the house account with very many loans joins as a handful of rows.
    """
    starts = last_months(as_of, months)
    cs = F.col("collection_start_ts")
    window = (cs >= day_start(starts[0])) & (cs <= day_end(as_of))
    in_collections = (
        loans.where(F.col("client_id").isNotNull() & window)
        .groupBy(month_start("collection_start_ts").alias("month"), "client_id")
        .agg(F.max("origination_ts").alias("latest_origination"))
    )
    firsts = (
        loans.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.min("origination_ts").alias("first_origination"))
    )
    returning = F.col("first_origination") < F.col("latest_origination")
    per_client = in_collections.join(firsts, "client_id").select("month", returning.alias("returning"))
    per_month = per_client.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("returning")).alias("returning_customers"),
    )
    calendar = loans.sparkSession.createDataFrame([(s,) for s in starts], "month date")
    return calendar.join(per_month, "month", "left").select(
        "month",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("returning_customers", F.lit(0)).cast("bigint").alias("returning_customers"),
    )
