"""Exact and approximate quantiles per group, and binning by quantile thresholds.

Spark's ``percentile`` keeps all of a group's distinct values in one task. Here each scan builds
a histogram with a bounded number of buckets, and the next scan refines the bucket containing the
target rank. Two scans usually suffice, three for billions of rows; input rows are never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    nanvl,
    percentile_approx,
    when,
)

from furrow.operators.frames import materialize_summary
from furrow.operators.joins import join_summary

LEADING_BITS = 9
NUM_BUCKETS = 4096
MAX_SORT_ROWS = 100_000


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return each group's non-null count ``n`` and one column per named quantile.

    Quantile p interpolates linearly at position ``p * (n - 1)`` of the sorted non-null values.
    Groups with only nulls are omitted. ``max_sort_rows`` controls how far buckets are refined
    before sorting and does not affect the result.
    """
    values = df.select(*by, col(value_col).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    # Use DECIMAL for exact positions; a DOUBLE can round to just below an integer.
    positions = {name: f"({p:.12f}BD * (n - 1))" for name, p in quantiles.items()}
    ranks = [
        f"bigint({fn}({pos}))" for pos in positions.values() for fn in ("floor", "ceil")
    ]
    coarse_buckets = _compute_bucket_stats(
        values, by, _round_to_leading_bits(col("_value"))
    )
    target_buckets = materialize_summary(
        coarse_buckets.withColumn("n", F.sum("_rows").over(Window.partitionBy(*by)))
        .withColumn(
            "_rank", expr(f"explode(array_distinct(array({', '.join(ranks)})))")
        )
        .withColumn("_skip", col("_rank"))
        .transform(_select_bucket_by_rank)
    )

    def refine_buckets(bucket_expr: str) -> DataFrame:
        candidates = join_summary(values, target_buckets, by).filter(
            "_value BETWEEN _low AND _high"
        )
        buckets = _compute_bucket_stats(
            candidates, [*by, "n", "_rank", "_skip"], expr(bucket_expr)
        )
        return _select_bucket_by_rank(buckets)

    while not target_buckets.filter(
        f"_rows > {max_sort_rows} AND _low < _high"
    ).isEmpty():
        target_buckets = materialize_summary(
            refine_buckets(
                f"floor(try_divide(_value - _low, _high - _low) * {NUM_BUCKETS})"
            )
        )
    quantile_exprs = [_interpolate(pos).alias(name) for name, pos in positions.items()]
    return refine_buckets("_value").groupBy(*by, "n").agg(*quantile_exprs)


def _round_to_leading_bits(value: Column) -> Column:
    """Scale a value and round it to a few bits (Veltkamp's split) to bucket any numeric range."""
    scaled = value * 2.0**-60
    product = scaled * (2.0 ** (53 - LEADING_BITS) + 1)
    return nanvl(product - (product - scaled), value)


def _compute_bucket_stats(
    values: DataFrame, by: Sequence[str], bucket_expr: Column
) -> DataFrame:
    """Return each bucket's row count, value range and number of preceding rows in its group."""
    buckets = values.groupBy(*by, bucket_expr.alias("_slice")).agg(
        expr("count(*) AS _rows"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_low"))
    return buckets.select(
        *by, "_rows", "_low", "_high", (running_count - col("_rows")).alias("_before")
    )


def _select_bucket_by_rank(slices: DataFrame) -> DataFrame:
    """Select the bucket containing row offset ``_skip`` and make the offset relative to it."""
    rebased = slices.withColumn("_skip", expr("_skip - _before")).drop("_before")
    return rebased.filter("_skip >= 0 AND _skip < _rows")


def _interpolate(position: str) -> Column:
    lower, upper = (
        f"max(if(_rank = {fn}({position}), _low, NULL))" for fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * double({position} % 1)")


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles and exact ``n``, ``min`` and ``max`` per group in one scan.

    Each estimate is an input value, at most ``rank_error * n`` ranks from the true quantile.
    """
    percentiles = percentile_approx(
        value_col, list(quantiles.values()), round(2 / rank_error)
    )
    estimates = [percentiles[index].alias(name) for index, name in enumerate(quantiles)]
    return (
        df.dropna(subset=value_col)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            F.min(value_col).alias("min"),
            *estimates,
            F.max(value_col).alias("max"),
        )
    )


def with_bands(
    df: DataFrame,
    thresholds: DataFrame,
    by: Sequence[str],
    value_col: str,
    threshold_cols: Sequence[str],
    labels: Sequence[str],
    output: str,
) -> DataFrame:
    """Assign each value a band label, using its group's thresholds as inclusive upper bounds.

    ``labels`` has one more entry than ``threshold_cols``, for values above every threshold. A null
    value or a group without thresholds gets a null label.
    """
    *lower_labels, top_label = labels
    band_exprs = [
        when(col(value_col) <= col(threshold_col), label)
        for threshold_col, label in zip(threshold_cols, lower_labels, strict=True)
    ]
    band = coalesce(
        *band_exprs, when(col(value_col) > col(threshold_cols[-1]), top_label)
    )
    joined = join_summary(df, thresholds.select(*by, *threshold_cols), by, "left")
    return joined.withColumn(output, band).drop(*threshold_cols)
