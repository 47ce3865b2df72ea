"""CSV and JSON I/O for exchanging data between jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructType

from furrow.functions.sql_text import quote_identifier

# RFC 4180 quoting, preserving whitespace and line endings.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so file size determines task size.
CSV_ROWS_PER_FILE = 500_000


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every DOUBLE column, since Spark sorts NaN above all numbers."""
    return _map_columns(df, DoubleType, "nanvl({}, NULL)")


def _map_columns(df: DataFrame, dtype: type, template: str) -> DataFrame:
    expressions = []
    for field in df.schema:
        name = quote_identifier(field.name)
        matches_type = isinstance(field.dataType, dtype)
        expressions.append(
            f"{template.format(name)} AS {name}" if matches_type else name
        )
    return df.selectExpr(*expressions)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files. Null, NaN and empty strings all become empty fields."""
    cleaned = _map_columns(nan_as_null(df), StringType, "nullif({}, '')")
    writer = cleaned.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    writer.mode("overwrite").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header, failing if the header or a field does not match ``schema``.

    If no schema is given, it is inferred at the cost of a second pass.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, enforceSchema=False)


def write_json_records(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines, one record per row, including null fields."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
