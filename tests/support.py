"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.market_data import LINES_SCHEMA
from wattloom.schemas import FEEDS, HISTORY_NAME, HISTORY_SCHEMA

OPEN_END_TIMESTAMP = datetime(9999, 12, 31)

TABLE_SCHEMAS = {
    **{feed.bronze_name: feed.bronze_schema for feed in FEEDS},
    **{feed.lines_name: LINES_SCHEMA for feed in FEEDS},
    HISTORY_NAME: HISTORY_SCHEMA,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples, treating timestamps as UTC regardless of the system time zone."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def _strip_timezones(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order and returning timestamps as naive UTC."""
    return list(
        zip(*(column.to_pylist() for column in _strip_timezones(df.toArrow()).columns))
    )


def write_rows(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_strip_timezones(_to_arrow_table(rows, schema)), path)


def write_extract(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write an extract with the given rows and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.pop(name, []), schema)
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the extract's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _sort_key(row: Sequence, float_indices: set[int]) -> tuple:
    exact_keys = [
        (value is not None, value)
        for index, value in enumerate(row)
        if index not in float_indices
    ]
    return (
        *exact_keys,
        *(
            (row[index] is not None, round(row[index] or 0.0, 6))
            for index in sorted(float_indices)
        ),
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, in any order and within floating-point tolerance."""
    datasets = [
        collect_rows(data) if isinstance(data, DataFrame) else list(map(tuple, data))
        for data in (actual, expected)
    ]
    float_indices = {
        index
        for rows in datasets
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: _sort_key(row, float_indices)) for rows in datasets
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL query run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df, expected.fetchall())


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_data_files(path: str) -> set[str]:
    """List Parquet files under a local directory. Each write uses new file names, so this reveals rewrites."""
    folder = Path(path.removeprefix("file:"))
    return {str(file.relative_to(folder)) for file in folder.rglob("part-*.parquet")}


def count_rows_written_since(path: str, files_before: set[str]) -> int:
    """Count rows in new Parquet files under a local directory, excluding files that were only moved."""
    existing_names = {Path(name).name for name in files_before}
    folder = Path(path.removeprefix("file:"))
    return sum(
        pq.read_metadata(folder / name).num_rows
        for name in list_data_files(path)
        if Path(name).name not in existing_names
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_query_plan(df).split("== Initial Plan ==")[0]


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


@contextmanager
def stopping(
    owner: object,
    method: str,
    *,
    after: bool = False,
    when=lambda *args, **kwargs: True,
) -> Iterator[None]:
    """Inject a crash just before (or ``after``) a method call matching ``when``, and expect the block to raise it."""
    original_method = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if not when(*args, **kwargs):
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, method, inject_crash)
        yield
