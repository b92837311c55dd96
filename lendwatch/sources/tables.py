"""Named sources.

A relation is addressed by name and resolved to a Parquet folder (the
default), a catalog table, or a JDBC table.  Every read applies the declared
schema, so the plans downstream see stable types and Catalyst can prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.sources.schemas import schema_of


def table_path(tables_dir: str, name: str) -> str:
    """Location of relation ``name`` under a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_source(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read relation ``name`` with its declared schema.

    ``fmt`` is ``parquet`` (``location`` is a path), ``table`` (``location``
    is a catalog table name, default ``name``) or ``jdbc`` (``options`` carry
    ``url``/``dbtable`` and, for parallel reads, ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions``).
    """
    schema = schema_of(name)
    if fmt == "table":
        df = spark.table(location or name)
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt == "jdbc":
        opts = dict(options or {})
        df = spark.read.format("jdbc").options(**opts).load()
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if location is None:
        raise ValueError("a location is required for file sources")
    reader = spark.read.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.format(fmt).load(location)


@dataclass(frozen=True)
class Relations:
    """The six reporting relations, as DataFrames."""

    calls: DataFrame
    agent_intervals: DataFrame
    borrowers: DataFrame
    loans: DataFrame
    loan_events: DataFrame
    payments: DataFrame


def load_relations(spark: SparkSession, tables_dir: str) -> Relations:
    """Lazily read the six relations from a folder of Parquet tables."""

    def rd(name: str) -> DataFrame:
        return read_source(spark, name, table_path(tables_dir, name))

    return Relations(
        calls=rd("call_records"),
        agent_intervals=rd("agent_intervals"),
        borrowers=rd("borrowers"),
        loans=rd("loan_accounts"),
        loan_events=rd("loan_events"),
        payments=rd("loan_payments"),
    )
