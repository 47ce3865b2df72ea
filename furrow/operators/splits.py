"""Train/test splits and folds of exact sizes that depend only on the rows and a seed."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when, xxhash64

from furrow.operators.frames import create_local_df, materialize_summary
from furrow.operators.joins import join_salted, join_summary
from furrow.operators.ranking import (
    BucketedOrdering,
    with_summary_cumsum,
    with_content_ids,
)
from furrow.sources.scratch import materialize

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"
ROW_KEY = ("row_id", "_exact")


def allocate_test_quotas(sizes: Sequence[int], test_fraction: float) -> list[int]:
    """Allocate ``ceil(test_fraction * total)`` test rows across strata by largest remainder.

    Ties go to the earlier stratum.
    """
    total = sum(sizes)
    n_test = _places(total, test_fraction)
    quotas = [n_test * size // total for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: -(n_test * sizes[index] % total)
    )
    for index in by_remainder[: n_test - sum(quotas)]:
        quotas[index] += 1
    return quotas


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add and materialize the ``ROW_KEY`` columns used for sampling, unless already present."""
    if set(ROW_KEY) <= set(df.columns):
        return df
    # Rows that differ only in the last digits of a number share an id; the exact hash breaks ties.
    return materialize(
        with_content_ids(df, "row_id").withColumn("_exact", xxhash64(*df.columns))
    )


def stratified_split(
    df: DataFrame,
    stratum_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    min_stratum_rows: int = 1,
) -> DataFrame:
    """Add ``split``, with each stratum's exact quota of test rows, and a 64-bit ``row_id``.

    No key is required: duplicate rows are sampled independently. Multiple splits of one table can
    reuse the result of ``with_row_ids``. Raises ``ValueError`` if a stratum has fewer than
    ``min_stratum_rows`` rows.
    """
    ordering = BucketedOrdering.shuffled(with_row_ids(df), [stratum_col], ROW_KEY, seed)
    sizes = materialize_summary(ordering.sizes())
    if small_strata := [
        row[0] for row in sizes.filter(f"_size < {min_stratum_rows}").take(10)
    ]:
        raise ValueError(
            f"Strata with fewer than {min_stratum_rows} rows: {small_strata}."
        )
    input_cols = (name for name in df.columns if name not in ROW_KEY)
    return _with_split(ordering, sizes, test_fraction).select(
        *input_cols, "split", "row_id"
    )


def grouped_split(
    df: DataFrame,
    group_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each whole group to one ``split``. ``test_fraction`` applies to groups, not rows."""
    groups = materialize(df.select(group_col, lit(0).alias("_stratum")).distinct())
    ordering = BucketedOrdering.shuffled(groups, ["_stratum"], [group_col], seed)
    group_splits = _with_split(
        ordering, materialize_summary(ordering.sizes()), test_fraction
    )
    return join_salted(
        df, group_splits.select(group_col, "split"), group_col, null_safe=True
    )


def shuffled_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    stratum_col: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a pseudo-random ``fold``. Sizes differ by at most one, overall and in each stratum."""
    stratified = df.withColumn(
        "_stratum", col(stratum_col) if stratum_col else isnull(key)
    )
    ordering = BucketedOrdering.shuffled(stratified, ["_stratum"], [key], seed)
    # Continue the round-robin assignment across strata to keep overall fold sizes balanced.
    offsets = with_summary_cumsum(ordering.sizes(), "_size", "_start", "_stratum").drop(
        "_size"
    )
    numbered = join_summary(ordering.numbered(), offsets, ["_stratum"])
    return numbered.select(
        *df.columns, expr(f"int((_start + _position) % {n_folds}) AS fold")
    )


def interleaved_folds(
    df: DataFrame, key: str, n_folds: int, stratum_col: str
) -> DataFrame:
    """Add a ``fold``, assigned round-robin in key order within each stratum."""
    numbered = BucketedOrdering.sorted(df, [stratum_col], key).numbered()
    return numbered.select(*df.columns, expr(f"int(_position % {n_folds}) AS fold"))


def consecutive_folds(
    df: DataFrame, key: str, n_folds: int, stratum_col: str
) -> DataFrame:
    """Add a ``fold`` by splitting each stratum evenly into contiguous blocks in key order."""
    numbered = BucketedOrdering.sorted(df, [stratum_col], key).numbered()
    return numbered.select(
        *df.columns, expr(f"int(_position * {n_folds} DIV _size) AS fold")
    )


def _places(total: int, test_fraction: float) -> int:
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )
    return math.ceil(Fraction(str(test_fraction)) * total)


def _with_split(
    ordering: BucketedOrdering, sizes: DataFrame, test_fraction: float
) -> DataFrame:
    flagged = ordering.flag_first(
        col("_held_out"), "split", _compute_test_quotas(sizes, test_fraction)
    )
    return flagged.withColumn("split", when(col("split"), TEST).otherwise(TRAIN))


def _compute_test_quotas(sizes: DataFrame, test_fraction: float) -> DataFrame:
    """Compute ``allocate_test_quotas`` for the sorted strata, even with too many to collect."""
    stratum_col, _ = sizes.columns
    if sizes.isLocal():
        size_by_stratum = dict(
            sorted(sizes.collect(), key=lambda row: (row[0] is not None, row[0]))
        )
        rows = zip(
            size_by_stratum,
            allocate_test_quotas(list(size_by_stratum.values()), test_fraction),
        )
        return create_local_df(sizes.sparkSession, rows, sizes.schema).toDF(
            stratum_col, "_held_out"
        )
    total = sizes.agg(F.sum("_size")).first()[0]
    n_test = _places(total, test_fraction)
    base_quotas = sizes.selectExpr(
        "*", f"{n_test}BD * _size div {total} AS _whole", "1 AS _one"
    )
    n_unallocated = n_test - base_quotas.agg(F.sum("_whole")).first()[0]
    remainder = expr(f"{n_test}BD * _size % {total}")
    ranked = with_summary_cumsum(
        base_quotas, "_one", "_rank", remainder.desc(), stratum_col
    )
    return ranked.select(
        stratum_col, expr(f"_whole + int(_rank < {n_unallocated}) AS _held_out")
    )
