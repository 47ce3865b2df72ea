"""Shared fixtures: a Spark session and standard, messy and empty source datasets."""

import contextlib
import os

import duckdb
import pytest

from furrow.session import build_session
from furrow.sources import tables
from tests.support import ALL_TABLES

NON_NULLABLE_COLUMNS = {"ano", "nome_padronizado"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark in a temp directory so that workers cannot import furrow, as on a cluster."""
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "2g"}
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        name = f"{table.name}.parquet"
        duckdb.execute(f"COPY (FROM '{small_dir}/{name}' LIMIT 0) TO '{folder}/{name}'")
    return str(folder)


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory):
    """Copy the small dataset and inject data quality issues.

    Rows are shuffled, and extra nulls, NaNs and duplicates are added. The larger fact tables are
    skewed by assigning a third of their rows to one municipality.
    """
    folder = tmp_path_factory.mktemp("messy")
    for table in ALL_TABLES:
        name = f"{table.name}.parquet"
        source = f"(SELECT *, row_number() OVER () AS n FROM '{small_dir}/{name}')"
        exprs = {"n": "n", **_null_injection_exprs(table)}
        if table in (tables.PRODUCTION, tables.ZONING, tables.PRICES):
            hot_key = (
                f"(SELECT min(id_municipio) FROM '{small_dir}/dim_municipio.parquet')"
            )
            exprs["id_municipio"] = f"if(n % 3 = 0, {hot_key}, id_municipio)"
        replacements = ", ".join(
            f"{expr} AS {column}" for column, expr in exprs.items()
        )
        query = f"SELECT * REPLACE ({replacements}) FROM {source}"
        if table in tables.FACT_TABLES:
            query = f"{query} UNION ALL {query} WHERE n % 17 = 0"
        shuffled = f"SELECT * EXCLUDE (n) FROM ({query}) ORDER BY hash(n)"
        duckdb.execute(f"COPY ({shuffled}) TO '{folder}/{name}'")
    return str(folder)


def _null_injection_exprs(table):
    """Return SQL per nullable double or string column that injects nulls, plus NaNs for doubles."""
    exprs = {}
    for salt, (column, dtype) in enumerate(table.columns.items()):
        if dtype in ("double", "string") and column not in NON_NULLABLE_COLUMNS:
            value = "'NaN'::DOUBLE" if dtype == "double" else column
            bucket = f"hash(n * 100 + {salt}) % 80"
            exprs[column] = (
                f"CASE {bucket} WHEN 0 THEN NULL WHEN 1 THEN {value} ELSE {column} END"
            )
    return exprs
