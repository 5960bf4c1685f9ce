"""Helpers for building test DataFrames and comparing Spark results against DuckDB."""

import math
import os
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.feeds import Feed
from tillhouse.sources.inputs import SCHEMAS


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def at(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def arrow_table(schema: StructType | str, rows) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def create_raw_df(spark: SparkSession, feed: Feed, rows) -> DataFrame:
    """Create a raw feed DataFrame from tuples of column values, each with an optional trailing ISO arrival time."""
    num_cols = len(feed.columns)
    raw_rows = [
        (
            *row[:num_cols],
            f"{feed.name}/a.csv",
            at(row[num_cols] if row[num_cols:] else "2025-01-01"),
        )
        for row in rows
    ]
    return create_df(spark, feed.raw_schema, raw_rows)


def collect_ordered_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving row order and casting timestamps to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def in_any_order(rows) -> list[tuple]:
    """Sort rows with nulls last for order-insensitive comparison."""

    def sort_key(value):
        return value is None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def collect_rows(df: DataFrame) -> list[tuple]:
    return in_any_order(collect_ordered_rows(df))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _schema_signature(actual) == _schema_signature(expected)
    normalize = list if ordered else in_any_order
    actual_rows = normalize(collect_ordered_rows(actual))
    expected_rows = normalize(collect_ordered_rows(expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(ours, theirs) -> bool:
    both_floats = isinstance(ours, float) and isinstance(theirs, float)
    return math.isclose(ours, theirs, rel_tol=1e-12) if both_floats else ours == theirs
