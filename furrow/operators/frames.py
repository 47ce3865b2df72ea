"""DataFrame helpers for size-limited transfers to and from the driver, reshaping and hashing."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, isnull, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.functions.sql_text import quote_identifier
from furrow.session import task_slots
from furrow.sources.scratch import materialize

# Categories, classes, strata and folds become query plan literals, so their cardinality is capped.
MAX_COLLECT_ROWS = 10_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect all rows, raising an error rather than truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


def distinct_values(df: DataFrame, column: str, limit: int = MAX_COLLECT_ROWS) -> list:
    """Return the sorted, distinct non-null values of a low-cardinality column."""
    distinct_df = df.select(column).dropna().distinct()
    return sorted(
        row[0] for row in collect_bounded(distinct_df, f"values of {column}", limit)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_summary(
    summary_df: DataFrame, inline_rows: int = MAX_COLLECT_ROWS
) -> DataFrame:
    """Compute a summary once, inlining it in the plan if small or writing it to a table if not."""
    if summary_df.isLocal():
        return summary_df
    cached_df = summary_df.coalesce(task_slots(summary_df.sparkSession)).persist()
    try:
        arrow_table = cached_df.limit(inline_rows + 1).toArrow()
        if len(arrow_table) > inline_rows:
            return materialize(cached_df)
    finally:
        cached_df.unpersist()
    return summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition batch input with fewer files than task slots, ahead of expensive per-row work."""
    slots = task_slots(df.sparkSession)
    return (
        df if df.isStreaming or len(df.inputFiles()) >= slots else df.repartition(slots)
    )


def group_round_robin(
    df: DataFrame, keys: Sequence[str], group_index: Column, n_partitions: int
) -> GroupedData:
    """Group by ``keys``, assigning groups to partitions round-robin by ``group_index``.

    Intended for a few expensive groups: hash partitioning would skew them across tasks, and
    adaptive query execution, which only considers data size, would coalesce them into one.
    """
    n_partitions = max(n_partitions, 1)
    assigned_df = df.withColumn(
        "_task", pmod(group_index, lit(n_partitions)).cast("int")
    )
    return assigned_df.repartitionById(n_partitions, "_task").groupBy(*keys, "_task")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` for each key, with nulls ordered lowest.

    Uses an aggregate instead of a window so keys with many versions are reduced before the shuffle.
    """
    latest_df = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("_newest"))
    return latest_df.select(*keys, "_newest.*")


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of the DataFrame's contents that is independent of row order."""
    return df.agg(_aggregate_hashes(content_hash(df, df.columns))).first()[0]


def fingerprints_by(df: DataFrame, column: str) -> dict[str, str]:
    """Fingerprint the rows for each value of a low-cardinality column, at full float precision."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    rows = collect_bounded(
        df.groupBy(column).agg(_aggregate_hashes(row_hash)), f"values of {column}"
    )
    return {str(value): checksum for value, checksum in sorted(rows)}


def _aggregate_hashes(hashes: Column) -> Column:
    return concat_ws(":", count("*"), F.sum(hashes.cast("decimal(20, 0)")))


def content_hash(df: DataFrame, columns: Sequence[str], seed: int = 0) -> Column:
    """Hash the columns to 64 bits, casting doubles to float to ignore summation-order rounding."""
    downcasts = {"double": "float", "array<double>": "array<float>"}
    dtypes = dict(df.dtypes)
    cast_exprs = [
        f"CAST({quote_identifier(n)} AS {downcasts.get(dtypes[n], dtypes[n])})"
        for n in columns
    ]
    # xxhash64 skips nulls, so add an explicit null flag for each column.
    null_flags = [f"{quote_identifier(name)} IS NULL" for name in columns]
    return expr(f"xxhash64({int(seed)}L, {', '.join(cast_exprs + null_flags)})")
