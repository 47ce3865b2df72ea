"""DuckDB subqueries over the source tables that convert NaN to null, for use in the jobs' SQL."""

from furrow.sources import tables


def _clean_table_sql(table: tables.Table) -> str:
    double_cols = [name for name, dtype in table.columns.items() if dtype == "double"]
    # Avoid isnan(): DuckDB optimizes it away using Parquet statistics, where some writers omit NaN.
    exprs = ", ".join(
        f"if({c}::VARCHAR LIKE '%nan', NULL, {c}) AS {c}" for c in double_cols
    )
    return f"(SELECT * REPLACE ({exprs}) FROM {table.name})"


def _parse_year_sql(source_sql: str) -> str:
    return f"""(
        SELECT * REPLACE (try_cast(ano AS INTEGER) AS ano) FROM {source_sql}
        WHERE regexp_full_match(trim(ano, ' '), '[0-9]{{4}}')
    )"""


COORDINATES = _clean_table_sql(tables.COORDINATES)
PRODUCTION = _clean_table_sql(tables.PRODUCTION)
WEATHER = _clean_table_sql(tables.WEATHER)
ZONING = _clean_table_sql(tables.ZONING)
PRICES = _clean_table_sql(tables.PRICES)
SAMPLES = _clean_table_sql(tables.SAMPLES)
DATED_PRODUCTION = _parse_year_sql(PRODUCTION)
DATED_NDVI = _parse_year_sql(_clean_table_sql(tables.NDVI))
