"""Versioned tables: publish-by-commit for every table the jobs maintain.

A write lands in its own ``data/version=<id>`` folder and becomes visible
only when a one-row commit marker is written under ``_commits/<id>``.  Readers
take the folders of committed versions only, so a stopped or failed job leaves
readers on the previous version, never on a partial one, and no job deletes
or overwrites files.  Version ids sort by commit time.

Typical reads: the latest version (a full refresh), the latest version per
key (slots of a dashboard, dates of a backfill), or all versions (an
append-only record table).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.workspace import path_exists

VERSION = "version"
COMMIT_SCHEMA = "version string, note string, committed_at timestamp_ntz, parts array<string>"


def new_version_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A table of committed versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.commits_path = f"{self.root}/_commits"

    # Writing -----------------------------------------------------------

    def commit(
        self,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
        note: str = "",
        parts: list[str] | None = None,
    ) -> str:
        """Write ``df`` as a new version and commit it; returns the id.

        ``parts`` lists the values of the single ``partition_by`` column
        that this version replaces; :meth:`read_latest_parts` uses it to
        read only the newest version of each part.
        """
        vid = new_version_id()
        # Each version writes its own folder, so concurrent writers (several
        # streams publishing to one store) never share a staging folder.
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.data_path}/{VERSION}={vid}")
        self._mark(vid, note, parts)
        return vid

    def _mark(self, vid: str, note: str, parts: list[str] | None = None) -> None:
        marker = self.spark.createDataFrame(
            [(vid, note, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), parts or [])],
            COMMIT_SCHEMA,
        )
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.commits_path}/{vid}")

    # Reading -----------------------------------------------------------

    def exists(self) -> bool:
        return path_exists(self.spark, self.commits_path)

    def commits(self) -> DataFrame:
        """Committed versions: version, note, committed_at."""
        if not self.exists():
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(self.commits_path)

    def notes(self) -> set[str]:
        """Notes of the committed versions (for example batch ids)."""
        return {r["note"] for r in self.commits().select("note").distinct().collect()}

    def latest_version(self) -> str | None:
        row = self.commits().agg(F.max(VERSION).alias("v")).first()
        return row["v"] if row else None

    def read_all(self, schema: str | None = None, note: str | None = None) -> DataFrame:
        """Rows of every committed version, or of those committed with
        ``note``, with their ``version``."""
        if not self.exists():
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read.option("basePath", self.data_path)
        if schema:
            reader = reader.schema(schema)
        data = reader.parquet(self.data_path)
        # The ids prune folders; a join would broadcast them for every read.
        chosen = self.commits() if note is None else self.commits().where(F.col("note") == note)
        return data.where(F.col(VERSION).isin([r[VERSION] for r in chosen.select(VERSION).distinct().collect()]))

    def read_latest(self) -> DataFrame:
        """Rows of the latest committed version (the version column dropped)."""
        vid = self.latest_version()
        if vid is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        data = self.spark.read.option("basePath", self.data_path).parquet(self.data_path)
        return data.where(F.col(VERSION) == F.lit(vid)).drop(VERSION)

    def read_latest_per(self, *keys: str) -> DataFrame:
        """For each value of ``keys``, the rows of the latest committed
        version that wrote that key.  The (key, version) pairs are reduced by
        aggregation before they are joined back."""
        rows = self.read_all()
        newest = rows.groupBy(*keys).agg(F.max(VERSION).alias("_newest"))
        return (
            rows.join(newest, list(keys))
            .where(F.col(VERSION) == F.col("_newest"))
            .drop("_newest", VERSION)
        )


    def read_latest_parts(self, part_col: str) -> DataFrame | None:
        """For a table whose versions each replace some values of
        ``part_col``, the rows of the newest version of every part.

        The newest version per part comes from the commit markers, and the
        data read is pruned to those (version, part) folders.
        """
        if not self.exists():
            return None
        newest = (
            self.commits()
            .select(VERSION, F.explode("parts").alias("part"))
            .groupBy("part")
            .agg(F.max(VERSION).alias(VERSION))
            .groupBy(VERSION)
            .agg(F.collect_list("part").alias("parts"))
            .collect()
        )
        if not newest:
            return None
        data = self.spark.read.option("basePath", self.data_path).parquet(self.data_path)
        cond = None
        for r in newest:
            c = (F.col(VERSION) == F.lit(r[VERSION])) & F.col(part_col).cast("string").isin(list(r["parts"]))
            cond = c if cond is None else (cond | c)
        return data.where(cond).drop(VERSION)
