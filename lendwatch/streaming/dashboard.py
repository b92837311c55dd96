"""Keeping the dashboard current as source rows arrive.

Each of the six relations is read as a stream.  Every micro-batch is landed
in that relation's versioned table (once per epoch), and then the slots that
read the relation are recomputed from the landed rows and published to the
dashboard store.  Publishing runs beside the streams: one publication takes in
all batches landed since the last, so a backlog of many small batches does not
read the landed rows once for each of them.  When every row has arrived the published
slots equal a full refresh over the complete tables, whatever the arrival
order, batch sizes or restarts: the slots are functions of the landed
tables, and landing is idempotent per epoch.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import DEFAULT_AS_OF
from lendwatch.plans import dashboard as db
from lendwatch.sources.schemas import schema_of
from lendwatch.sources.tables import Relations
from lendwatch.sources.versioned import VersionedTable
from lendwatch.streaming.jobs import read_stream

# Relation name -> (field of Relations, metrics that read it).
RELATION_SLOTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "call_records": ("calls", ("timeToContact",)),
    "agent_intervals": ("agent_intervals", ("productivity",)),
    "borrowers": ("borrowers", ("newcustomers", "newcustomers_st01", "newcustomers_st02")),
    "loan_accounts": (
        "loans",
        ("production", "number_of_loans_outstanding", "newcustomers_st01", "newcustomers_st02",
         "number_of_loans_past_due", "dollars_in_past_due", "charged_off_percent"),
    ),
    "loan_events": ("loan_events", ("dollar_outstanding", "dollars_in_past_due")),
    "loan_payments": ("payments", ("returned_percent", "fpd", "spd", "tpd")),
}


class IncrementalDashboard:
    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self._publishing = threading.Lock()
        self._publisher = ThreadPoolExecutor(max_workers=1, thread_name_prefix="dashboard-publisher")
        self._stale: set[str] = set()  # metrics with landed rows that no publication has read
        self._marking = threading.Lock()
        self._waiting = False  # whether a publication is due that has not begun
        self._last: Future | None = None
        self.store = db.DashboardStore(spark, f"{self.root}/store")

    def landed(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/landed/{name}")

    def relations(self) -> Relations:
        def rows(name: str) -> DataFrame:
            t = self.landed(name)
            schema = schema_of(name)
            if not t.exists():
                return self.spark.createDataFrame([], schema)
            return t.read_all().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

        return Relations(
            calls=rows("call_records"),
            agent_intervals=rows("agent_intervals"),
            borrowers=rows("borrowers"),
            loans=rows("loan_accounts"),
            loan_events=rows("loan_events"),
            payments=rows("loan_payments"),
        )

    def on_batch(self, name: str):
        table = self.landed(name)
        metrics = RELATION_SLOTS[name][1]

        def handle(batch: DataFrame, epoch_id: int) -> None:
            note = f"epoch={epoch_id}"
            if note not in table.notes():
                table.commit(batch, note=note)
            self._publish_soon(metrics)

        return handle

    def _publish_soon(self, metrics: tuple[str, ...]) -> None:
        """Have ``metrics`` published after what is being published now.
        Raises what stopped the last publication; its slots stay stale."""
        with self._marking:
            self._stale.update(metrics)
            last = self._last
            if last is not None and last.done():
                self._last = None
                last.result()
            if not self._waiting:
                self._waiting = True
                self._last = self._publisher.submit(self._publish_stale)

    def _publish_stale(self) -> None:
        with self._marking:
            self._waiting = False
            metrics = tuple(sorted(self._stale))
            self._stale.clear()
        try:
            self.publish(metrics)
        except Exception:
            with self._marking:
                self._stale.update(metrics)
            raise

    def publish(self, metrics: tuple[str, ...] | None = None) -> None:
        chosen = db.slots_for(metrics=metrics)
        # Streams share slots.  One at a time reads the landed rows and commits,
        # so a slot never goes back to what an earlier reader saw.
        with self._publishing:
            series = db.dashboard_series(self.relations(), self.as_of, metrics=metrics)
            self.store.replace(db.pack_series(series, db.slot_keys(self.spark, chosen)), note=f"as_of={self.as_of}")

    def start(self, sources: dict[str, str], files_per_trigger: int | None = None, once: bool = True):
        """Start one streaming query per relation; ``sources`` maps relation
        names to folders of arriving Parquet files.  Slots of rows landed by an
        earlier run are published again, as it may have stopped before that."""
        for name in sources:
            if self.landed(name).exists():
                self._publish_soon(RELATION_SLOTS[name][1])
        queries = []
        for name, folder in sources.items():
            writer = (
                read_stream(self.spark, name, folder, files_per_trigger)
                .writeStream.queryName(f"dashboard_{name}")
                .foreachBatch(self.on_batch(name))
                .option("checkpointLocation", f"{self.root}/checkpoints/{name}")
            )
            if once:
                writer = writer.trigger(availableNow=True)
            queries.append(writer.start())
        return queries

    def published(self) -> DataFrame:
        """The current series, once all rows landed so far are in them."""
        if self._last is not None:
            self._last.result()
        return db.published_series(self.store)
