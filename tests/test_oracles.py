"""Every query with oracle SQL equals it on the project's tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import fleetlake
from fleetlake.plans import tables
from tests.oracle import assert_same_bag, duckdb_rows

SQL_FILES = sorted(Path(fleetlake.__file__).parent.rglob("*.sql"))
SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_equals_oracle(spark, data_dir, scale, sql_file):
    tables_dir = data_dir / scale
    if not tables_dir.exists():
        pytest.skip(f"no {scale} tables")
    df = getattr(tables, sql_file.stem)(spark, str(tables_dir))
    want_names, want_rows = duckdb_rows(tables_dir, sql_file.read_text())
    assert_same_bag(df.columns, df.collect(), want_names, want_rows)
