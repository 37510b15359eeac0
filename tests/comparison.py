"""Helpers for comparing Spark results against DuckDB and against each other."""

import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aerowake.plans import sql
from aerowake.sources.tables import TABLE_SCHEMAS, get_table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def query_shared_table(
    data_dir: str, cte_name: str, columns: str = "*", rest: str = ""
) -> pa.Table:
    """Select from a shared CTE, such as ``clean_states``, with trailing clauses in ``rest``."""
    return run_sql(
        data_dir,
        sql.add_shared_ctes(
            f"-- with: {cte_name}\nSELECT {columns} FROM {cte_name} {rest}"
        ),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing doubles within 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan in the detailed ``formatted`` explain mode."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    is_double = [pa.types.is_float64(field.type) for field in table.schema]
    sort_columns = sorted(range(table.num_columns), key=is_double.__getitem__)

    def sort_key(row: Sequence) -> list[tuple]:
        values = (
            round(row[i], 6) if isinstance(row[i], float) else row[i]
            for i in sort_columns
        )
        return [(0,) if v is None else (1,) if v != v else (2, v) for v in values]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
