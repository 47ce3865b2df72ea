"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from furrow.operators.frames import create_local_df
from furrow.sources import tables

ALL_TABLES = (*tables.FEATURE_SOURCES, tables.VOTES, tables.SAMPLES)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_source(data_dir: Path, table: tables.Table, rows: Iterable[Sequence]) -> str:
    """Append rows to a source table as a new file. Omitted trailing values are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return add_file(data_dir, table, pa.Table.from_pylist(records, schema))


def add_file(data_dir: Path, table: tables.Table, rows: pa.Table) -> str:
    """Append a Parquet part file to a source table and return the data directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def make_labelled_df(spark: SparkSession, features, labels) -> DataFrame:
    """Build a DataFrame with the estimators' default input columns. Integer labels are classes."""
    labels = np.asarray(labels)
    label_type = "int" if labels.dtype == int else "double"
    rows = zip(
        range(len(labels)), np.asarray(features, float).tolist(), labels.tolist()
    )
    return create_local_df(
        spark, rows, f"row_id bigint, features array<double>, label {label_type}"
    )


def collect_model_outputs(
    model: Transformer, df: DataFrame, column: str = "prediction"
) -> np.ndarray:
    """Return a model's output column for a ``make_labelled_df`` DataFrame, ordered by row ID."""
    scored_df = model.transform(df).select("row_id", column)
    return np.array([value for _, value in collect_sorted_rows(scored_df)])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples, in a sort order that is robust to floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*result.to_pydict().values())
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value) -> tuple:
    if isinstance(value, (int, float)) and abs(value) < 2**31:
        return (1, float(f"{value * math.pi:.8g}") / math.pi)
    if isinstance(value, list):
        return (1, [_sort_key(entry) for entry in value])
    return (0,) if value is None else (1, value)


def _is_close(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(found, (list, tuple)) and expected is not None:
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    found = collect_sorted_rows(found)
    expected = collect_sorted_rows(expected)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for found_row, expected_row in zip(found, expected):
        assert _is_close(
            found_row, expected_row
        ), f"{found_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    found = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert found.schema.names == expected.schema.names
    assert (
        found.schema.types == expected.schema.types
    ), f"{found.schema} is not {expected.schema}"
    assert_same_rows(found, expected)
