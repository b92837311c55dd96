"""Current state of every loan, kept up to date by merging batches of new
history entries.

The state is hash-partitioned into buckets of ``loan_id``.  Merging a batch
reads only the buckets the batch touches, keeps per loan the entry with the
latest (effective time, history id), and commits just those buckets as a new
version; the other buckets stay as they are.  Merging is a ``max``, so a
late entry older than the stored one changes nothing and merging the same
batch twice is harmless; committed batch ids let a restart resume after the
last merged batch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.operators.history import latest_state
from lendwatch.sources.versioned import VersionedTable

STATE_COLUMNS = ("loan_id", "history_id", "effective_ts", "loan_status", "outstanding_principal", "outstanding_total")
BUCKET = "bucket"
DEFAULT_BUCKETS = 64


def bucket_of(loan_id, buckets: int):
    return F.pmod(F.xxhash64(loan_id), F.lit(buckets)).cast("int")


class LoanStateTable:
    """``buckets`` is fixed when the table is made; a later caller may leave it
    out, and another number is refused because loans would be looked up in the
    wrong buckets."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.table = VersionedTable(spark, root)
        layout = VersionedTable(spark, f"{root}/layout")
        if not layout.exists():
            layout.commit(spark.range(1).select(F.lit(buckets or DEFAULT_BUCKETS).alias("buckets")))
        self.buckets = layout.read_latest().first()["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(f"the loan state in {root} has {self.buckets} buckets, not {buckets}")

    def merged_batches(self) -> set[str]:
        return {n for n in self.table.notes() if n}

    def current(self) -> DataFrame:
        rows = self.table.read_latest_parts(BUCKET)
        if rows is None:
            schema = "loan_id bigint, history_id bigint, effective_ts timestamp_ntz, loan_status string, " \
                     "outstanding_principal decimal(18,2), outstanding_total decimal(18,2)"
            return self.spark.createDataFrame([], schema)
        return rows.select(*STATE_COLUMNS)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch of history entries; False when it was merged
        before.  One job writes the touched buckets."""
        if batch_id in self.merged_batches():
            return False
        incoming = latest_state(batch).withColumn(BUCKET, bucket_of(F.col("loan_id"), self.buckets))
        touched = sorted(r[BUCKET] for r in incoming.select(BUCKET).distinct().collect())
        if not touched:
            self.table.commit(incoming.select(*STATE_COLUMNS, BUCKET).limit(0), (BUCKET,), batch_id, [])
            return True
        stored = self.table.read_latest_parts(BUCKET)
        parts = [incoming]
        if stored is not None:
            parts.append(stored.where(F.col(BUCKET).isin(touched)).select(*incoming.columns))
        both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        merged = latest_state(both.select(*STATE_COLUMNS)).withColumn(BUCKET, bucket_of(F.col("loan_id"), self.buckets))
        self.table.commit(
            merged.repartition(len(touched), BUCKET), (BUCKET,), batch_id, [str(b) for b in touched]
        )
        return True


def upsert_batches(state: LoanStateTable, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Merge ``(batch_id, entries)`` in order, skipping merged ones, and
    return the current state."""
    for batch_id, entries in batches:
        state.merge(entries, batch_id)
    return state.current()
