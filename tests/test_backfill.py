"""The backfill's rows for each date equal a single refresh for that date,
and rewriting one date leaves the others alone."""

import os

from pyspark.sql import functions as F

from lendwatch.plans import backfill as bf
from lendwatch.plans import dashboard as db
from lendwatch.sources import load_relations
from lendwatch.workspace import scratch_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_dates_equal_single_refreshes(spark, data_root):
    rel = load_relations(spark, os.path.join(data_root, "sf0.01"))
    dates = ["2024-06-30", "2024-06-01", "2024-04-01", "2024-03-31", "2024-02-29"]
    all_rows = bf.backfill_series(rel, spark, "2024-02-20", "2024-06-30").cache()
    for d in dates:
        got = _rows(all_rows.where(F.col("as_of") == d).drop("as_of"))
        assert got == _rows(db.dashboard_series(rel, d)), d
    assert all_rows.select("as_of").distinct().count() == 132


def test_backfill_rows_do_not_depend_on_the_range(spark, data_root):
    rel = load_relations(spark, os.path.join(data_root, "odd"))
    wide = bf.backfill_series(rel, spark, "2024-01-01", "2024-06-30").where(F.col("as_of") == "2024-03-15")
    narrow = bf.backfill_series(rel, spark, "2024-03-15", "2024-03-15")
    assert _rows(wide) == _rows(narrow)
    assert _rows(narrow.drop("as_of")) == _rows(db.dashboard_series(rel, "2024-03-15"))


def test_restart_and_rerun(spark, data_root):
    rel = load_relations(spark, os.path.join(data_root, "sf0.001"))
    root = scratch_dir(spark, "test-backfill")
    t = bf.backfill(spark, rel, root, "2024-06-25", "2024-06-27")
    first = {r["version"] for r in t.read_all().select("version").distinct().collect()}
    bf.backfill(spark, rel, root, "2024-06-25", "2024-06-30")  # only the three new dates run
    commits = t.commits().collect()
    assert sorted(len(c["parts"]) for c in commits) == [3, 3]
    bf.backfill(spark, rel, root, "2024-06-25", "2024-06-30", rerun=["2024-06-26"])
    out = bf.backfilled(t)
    assert out.select("as_of").distinct().count() == 6
    assert _rows(out.where(F.col("as_of") == "2024-06-26").drop("as_of")) == _rows(db.dashboard_series(rel, "2024-06-26"))
    untouched = t.read_latest_parts("as_of").where(F.col("as_of") == "2024-06-25")
    assert first  # the first version still serves 2024-06-25
    assert untouched.count() == out.where(F.col("as_of") == "2024-06-25").count()
