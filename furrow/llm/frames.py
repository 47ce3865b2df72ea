"""DataFrame transformations shared by the corpus operators."""

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from furrow.llm.words import chunks
from furrow.operators.joins import HotKeys, join_summary
from furrow.operators.ranking import with_exclusive_cumsum
from furrow.sources.scratch import materialize, with_stable_ids


def repartition_texts(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` only if it is read from fewer files than there are cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(cores) if 0 < len(docs.inputFiles()) < cores else docs


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns({name: temp_df[temp_col][name] for name in names}).drop(
        temp_col
    )


def unnest_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, keeping ``extra_cols`` alongside them."""
    aliases = {name: f"_{uuid.uuid4().hex}" for name in extra_cols}
    flat = df.select("row.*", *(df[name].alias(temp) for name, temp in aliases.items()))
    return flat.drop(*extra_cols).withColumnsRenamed(
        {temp: name for name, temp in aliases.items()}
    )


def with_text_results(
    docs: DataFrame,
    function: Callable[..., Sequence],
    inputs: Sequence[Column | str],
    schema: str,
    *chunk_limits: int,
) -> DataFrame:
    """Add the columns that ``function`` computes from ``inputs``. The first input must be text.

    ``function`` receives Arrow arrays split by ``chunks`` using ``chunk_limits``, and returns one
    array per column of ``schema``. Other columns never leave the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(fields))]
        for rows in chunks(columns[0], *chunk_limits):
            results = function(*(column[rows] for column in columns))
            field_arrays = [
                pa.array(values, field.type) for values, field in zip(results, fields)
            ]
            parts.append(pa.StructArray.from_arrays(field_arrays, fields=fields))
        return pa.concat_arrays(parts)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    text_udf = arrow_udf(apply_in_chunks, result_type).asNondeterministic()
    return with_struct_fields(
        repartition_texts(docs), text_udf(*inputs), result_type.names
    )


def row_key(*columns: str) -> Column:
    """Build a non-null row key from ``doc_id`` and a null-aware hash of ``columns``."""
    null_flags = (isnull(name) for name in columns)
    return concat_ws(
        ":", F.hex(xxhash64(*columns, *null_flags)), col("doc_id").cast("string")
    )


def replicate_rows(docs: DataFrame, key: Column, quotas: DataFrame) -> DataFrame:
    """Replicate rows, unchanged, so each ``key`` has the total ``copies`` given in ``quotas``.

    The ``twins`` column of ``quotas`` is the number of input rows with that key. These rows are
    numbered and assigned copies round-robin. Hot keys, which are too frequent for one task, bypass
    the regular join and are numbered with prefix sums.
    """
    quotas = materialize(quotas)
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    active_quotas = quotas.where("copies > 0")
    hot_keys = HotKeys.among(quotas, "key", "twins").values
    is_hot = col("key").isin(hot_keys)
    key_window = Window.partitionBy("key").orderBy("key")
    regular_rows = rows.where(~is_hot) if hot_keys else rows
    numbered = regular_rows.join(active_quotas, "key").withColumn(
        "twin", row_number().over(key_window) - 1
    )
    if hot_keys:
        hot_rows = join_summary(rows, active_quotas.where(is_hot), ["key"]).withColumn(
            "one", lit(1)
        )
        hot_rows = with_exclusive_cumsum(
            with_stable_ids(hot_rows, "place"), "one", "twin", ["place"], ["key"]
        )
        numbered = numbered.unionByName(hot_rows.select(*numbered.columns))
    repeats = expr(
        "explode(array_repeat(0, int((copies + twins - 1 - twin) div twins)))"
    )
    return numbered.select("row", repeats).select("row.*")


def sort_with_salt(
    df: DataFrame, num_partitions: int, *order: Column | str
) -> DataFrame:
    """Range-partition and sort rows, salting with the source partition ID to split skewed keys."""
    salted = df.withColumn("_origin", spark_partition_id())
    keys = (*order, "_origin")
    return (
        salted.repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*order)
        .drop("_origin")
    )
