"""Each report equals its SQL statement, run by DuckDB over the same Parquet
tables, at two scales and on the copy with nulls and repeated keys."""

import os

import pytest

from lendwatch import reports
from lendwatch.operators import sql_names, sql_text

from helpers import assert_same_rows

EXACT = [n for n in sql_names() if hasattr(reports, n)]
DATASETS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", EXACT)
def test_report_matches_sql(spark, data_root, name, dataset):
    tables = os.path.join(data_root, dataset)
    if not os.path.isdir(tables):
        pytest.skip(f"no {dataset} tables")
    assert_same_rows(getattr(reports, name)(spark, tables), tables, sql_text(name))
