"""Running caller-supplied SQL over the named relations.

The relations are registered as temporary views under their names and the
SQL is run with named parameters (``:as_of`` and so on), so Catalyst
optimises the caller's text exactly like the library's own plans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_query(
    spark: SparkSession,
    sql: str,
    relations: Mapping[str, DataFrame],
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``sql`` with ``args`` bound to its named parameters, over
    ``relations`` registered as temporary views."""
    if not sql or not sql.strip():
        raise ValueError("no SQL given")
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
