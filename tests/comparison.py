"""Compare a job's output with the result of running its SQL specification in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from pagetide.schemas import SCHEMAS


def run_duckdb_query(source_dir, sql) -> pa.Table:
    """Run SQL in DuckDB against the tables in a source folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(sql))


def assert_matches_specification(actual: pa.Table, source_dir, specification):
    expected = run_duckdb_query(source_dir, specification.sql)
    actual = actual.drop_columns(specification.open_columns)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]!s:.900}\nmissing: {list(expected_rows - actual_rows)[:3]!s:.900}"


def _to_multiset(table):
    rows = (row.values() for row in table.to_pylist())
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
