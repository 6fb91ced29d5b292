"""Each query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

from pathlib import Path

import pytest

from fleetmart.catalog import JOBS as QUERIES
from tests.comparing import assert_same_rows, duckdb_over

SQL_DIR = Path(__file__).resolve().parents[1] / "fleetmart" / "plans" / "sql"

ORDERED = {"target_answer", "preview_forecast", "stg_rockets", "approx_top_customers"}

SQL_FILES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_reference_sql_has_a_query():
    assert set(SQL_FILES) <= set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(spark, data_root, name, scale):
    source_dir = str(Path(data_root) / scale)
    if not Path(source_dir).exists():
        pytest.skip(f"no {scale} tables")
    actual = QUERIES[name](spark, source_dir).toPandas()
    expected = duckdb_over(source_dir).sql((SQL_DIR / f"{name}.sql").read_text()).df()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
