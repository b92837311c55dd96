"""What becomes of applicants and of the loans that a store brings in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch import DEFAULT_AS_OF
from lendwatch.functions import as_date, day_end, month_start, norm
from lendwatch.operators.collecting import has_cleared
from lendwatch.operators.payments import debits
from lendwatch.operators.portfolio import store_key
from lendwatch.operators.timeline import with_nearest_event


def client_number(text: Column | str) -> Column:
    """A display number without spaces around it and without leading zeros; NULL
    for anything but ASCII digits."""
    digits = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(digits.rlike(r"\A[0-9]+\z"), F.ltrim(digits, F.lit("0")))


def application_conversion(forms: DataFrame, borrowers: DataFrame, loans: DataFrame, days: int = 30) -> DataFrame:
    """Per month, the forms (received_ts, display_number), the applicants behind
    them, those known as clients and those who took a loan within ``days``.

    An applicant took one if the next loan at or after a form came soon enough, so
    each form meets one loan, however many a client holds.
    """
    number = client_number("display_number").alias("number")
    sent = forms.select(number, "received_ts", month_start("received_ts").alias("month")).where("number is not null")
    asked = sent.groupBy("number", "month", "received_ts").agg(F.count("*").alias("forms"))
    clients = borrowers.select(number, "client_id").where("number is not null").distinct()
    taken = loans.select("client_id", "origination_ts").distinct().join(clients, "client_id")
    taken = taken.select("number", F.struct(F.col("origination_ts").alias("ts")).alias("event")).distinct()
    asked = with_nearest_event(asked, taken, "number", "received_ts", "loan", later=True)
    soon = F.coalesce(F.col("loan.ts") <= F.col("received_ts") + F.make_dt_interval(F.lit(days)), F.lit(False))
    applicants = asked.groupBy("number", "month").agg(F.sum("forms").alias("forms"), F.max(soon).alias("funded"))
    known = clients.select("number", F.lit(True).alias("known")).distinct()
    return applicants.join(known, "number", "left").groupBy("month").agg(
        F.sum("forms").alias("forms"), F.count("*").alias("applicants"), F.count("known").alias("clients"), F.count_if("funded").alias("funded")
    )


def cohort_repayment_curve(loans: DataFrame, payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per store and month of origination, how much of the money lent had come
    back by the end of each later month up to that of ``as_of``.

    Payments are summed per loan and month before they meet the loans, and the
    curve is added up over one row per cohort and month.
    """
    end, last = day_end(as_of), as_date(as_of).replace(day=1)
    made = loans.where(F.col("origination_ts") <= end).select("loan_id", store_key().alias("store"), month_start("origination_ts").alias("cohort_month"), "principal")
    exact = lambda c: F.sum(F.col(c).cast("decimal(28,2)")).alias(c)
    cohorts = made.groupBy("store", "cohort_month").agg(F.count("*").alias("loans"), exact("principal"))
    paid = payments.where(has_cleared() & (F.col("effective_ts") <= end)).groupBy("loan_id", month_start("effective_ts").alias("month")).agg(exact("amount"))
    # What was paid before the cohort's month counts from its start.
    age = F.greatest(F.months_between("month", "cohort_month").cast("int"), F.lit(0)).alias("age")
    paid = paid.join(made, "loan_id").groupBy("store", "cohort_month", age).agg(exact("amount"))
    ages = F.sequence(F.lit(0), F.months_between(F.lit(last), "cohort_month").cast("int"))
    grid = cohorts.withColumn("age", F.explode(ages))
    same = [grid[c].eqNullSafe(paid[c]) for c in ("store", "cohort_month", "age")]
    so_far = Window.partitionBy("store", "cohort_month").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = grid.join(paid, same, "left").select(*[grid[c] for c in grid.columns], "amount")
    repaid = F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(28,2)")
    percent = F.try_divide(100 * F.col("repaid").cast("double"), F.col("lent").cast("double"))
    return curve.select("store", "cohort_month", "age", "loans", F.col("principal").cast("decimal(28,2)").alias("lent"), repaid.alias("repaid")).withColumn("percent", percent)


#: Values of a fact with fewer loans to learn from share one group.
FEWEST_LOANS = 200


def first_debit_outcome(payments: DataFrame) -> DataFrame:
    """Per loan with debits, whether its first debit defaulted: NULL while one at
    that time is pending and none has failed."""
    status = norm("payment_status")
    failed = status.isNotNull() & ~status.isin("checked", "pending")
    at = debits(payments).groupBy("loan_id", "effective_ts").agg(F.max(F.coalesce(failed, F.lit(False))).alias("failed"), F.max(F.coalesce(status == "pending", F.lit(False))).alias("pending"))
    first = at.groupBy("loan_id").agg(F.min(F.struct("effective_ts", "failed", "pending")).alias("d"))
    return first.select("loan_id", F.when(F.col("d.failed"), True).when(~F.col("d.pending"), False).alias("defaulted"))


def first_payment_risk(loans: DataFrame, borrowers: DataFrame, payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated risk that a loan's first debit fails.

    A logistic regression learns from all loans whose first debit is decided, from
    what is known when a loan is made: store, the client's source and state, the
    principal, and whether the client is new.  Without a penalty its mean over the
    loans of a store or a source equals the share of them that defaulted.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    end = day_end(as_of)
    made = loans.where(F.col("origination_ts") <= end)
    outcome = first_debit_outcome(payments.where(F.col("effective_ts") <= end))
    clients = borrowers.select("client_id", norm("source").alias("source"), norm("state").alias("state"), "created_ts")
    # An account with very many loans is split by adaptive execution.
    facts = made.join(clients, "client_id", "left").join(outcome, "loan_id", "left").select(
        "loan_id",
        "defaulted",
        *[F.coalesce(F.concat(F.lit("="), c), F.lit("none")).alias(name) for name, c in (("store", store_key()), ("source", F.col("source")), ("state", F.col("state")))],
        F.coalesce(F.log1p(F.greatest("principal", F.lit(0)).cast("double")), F.lit(0.0)).alias("size"),
        F.col("principal").isNull().cast("double").alias("no_principal"),
        F.coalesce((F.date_diff("origination_ts", "created_ts") <= 7).cast("double"), F.lit(0.0)).alias("new_client"),
    )
    learnt = facts.where("defaulted is not null")
    names = ["store", "source", "state"]
    for name in names:
        large = learnt.groupBy(name).agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST_LOANS).select(name, F.col(name).alias(f"{name}_group"))
        facts = facts.join(large, name, "left").withColumn(f"{name}_group", F.coalesce(f"{name}_group", F.lit("few")))
    learnt = facts.where("defaulted is not null").withColumn("label", F.col("defaulted").cast("double"))
    if learnt.isEmpty():
        return facts.select("loan_id", "defaulted", F.lit(0.5).alias("risk"))
    groups, codes, flags = [f"{n}_group" for n in names], [f"{n}_code" for n in names], [f"{n}_flags" for n in names]
    indexer = StringIndexer(inputCols=groups, outputCols=codes, handleInvalid="keep").fit(learnt)
    encoder = OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep").fit(indexer.transform(learnt))
    assembler = VectorAssembler(inputCols=[*flags, "size", "no_principal", "new_client"], outputCol="features")
    prepare = lambda df: assembler.transform(encoder.transform(indexer.transform(df)))
    model = LogisticRegression(maxIter=100, tol=1e-8).fit(prepare(learnt))
    return model.transform(prepare(facts)).select("loan_id", "defaulted", vector_to_array("probability")[1].alias("risk"))
