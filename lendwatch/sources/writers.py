"""Record-table writers: append rows by column name, clear a table, and
save JSON records as typed rows.

Arguments are checked before any write, so a rejected call changes nothing.
Appends are a single Spark write job: executors write their partitions in
parallel and the job commit makes them visible together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.functions import is_json_object
from pyspark.sql.types import StructType

PATH_FORMATS = ("parquet", "orc", "json")


def _check_name(table: str) -> None:
    if table is None or not str(table).strip():
        raise ValueError("a table name is required")


def target_schema(spark: SparkSession, table: str, fmt: str = "table") -> StructType:
    """Schema of a catalog table (``fmt='table'``) or of a table folder."""
    _check_name(table)
    if fmt == "table":
        return spark.table(table).schema
    return spark.read.format(fmt).load(table).schema


def read_target(spark: SparkSession, table: str, fmt: str = "table") -> DataFrame:
    _check_name(table)
    return spark.table(table) if fmt == "table" else spark.read.format(fmt).load(table)


def align_to(rows: DataFrame, schema: StructType, columns: Sequence[str]) -> DataFrame:
    """Rows shaped as the target: named columns bound by name and cast to
    the target types, other target columns NULL (never the text 'None')."""
    names = {f.name for f in schema.fields}
    unknown = [c for c in columns if c not in names]
    if unknown:
        raise ValueError(f"unknown target columns: {unknown}")
    missing = [c for c in columns if c not in rows.columns]
    if missing:
        raise ValueError(f"rows lack the named columns: {missing}")
    chosen = set(columns)
    return rows.select(
        [
            (F.col(f.name) if f.name in chosen else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_rows(
    rows: DataFrame, table: str, columns: Sequence[str], *, fmt: str = "table"
) -> None:
    """Append ``rows`` to the named ``columns`` of an existing table.

    ``fmt='table'`` names a catalog table; ``parquet``, ``orc`` or ``json``
    name a table folder.  Duplicates are kept; nothing is deleted.
    """
    spark = rows.sparkSession
    _check_name(table)
    if not columns:
        raise ValueError("at least one column is required")
    aligned = align_to(rows, target_schema(spark, table, fmt), columns)
    if fmt == "table":
        aligned.write.insertInto(table)
    elif fmt in PATH_FORMATS:
        aligned.write.mode("append").format(fmt).save(table)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def save_json_records(
    records: DataFrame, json_col: str, table: str, *, fmt: str = "table"
) -> DataFrame:
    """Parse a column of JSON objects with the target table's schema (keys
    bound by name) and append them.  Returns the records that hold no complete
    object; these are not written."""
    spark = records.sparkSession
    schema = target_schema(spark, table, fmt)
    readable = is_json_object(json_col)
    parsed = records.where(readable).select(F.from_json(F.col(json_col), schema).alias("r")).select("r.*")
    append_rows(parsed, table, [f.name for f in schema.fields], fmt=fmt)
    return records.where(~readable)


def clear_table(spark: SparkSession, table: str) -> DataFrame:
    """Delete every row of catalog table ``table``; the table and its schema
    stay.  There is no predicate.  Returns the (empty) table."""
    _check_name(table)
    if not spark.catalog.tableExists(table):
        raise ValueError(f"no table named {table!r}")
    spark.sql(f"TRUNCATE TABLE {_quoted(table)}")
    return spark.table(table)


def _quoted(table: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in table.split("."))
