"""Table profiling: shapes, null counts, descriptive statistics and correlations."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    posexplode_outer,
    stddev_samp,
    var_pop,
)

from furrow.functions.sql_text import quote_identifier
from furrow.operators.frames import collect_bounded, create_local_df, union_all
from furrow.operators.quantiles import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DISTINCT_ERROR = 0.01
MAX_MOMENTS = 1_000_000


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``n_rows`` and ``n_columns`` for each table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
        )
        for name, df in tables.items()
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` (nulls and NaNs) per ``column_name`` in a single scan."""
    exprs = {name: quote_identifier(name) for name in df.columns}
    exprs |= {
        n: f"nanvl({exprs[n]}, NULL)" for n, t in df.dtypes if t in ("float", "double")
    }
    counts = [f"count({expr})" for expr in exprs.values()]
    non_null_counts = map_from_arrays(
        lit(df.columns), F.expr(f"array({', '.join(counts)})")
    )
    return (
        df.agg(count("*").alias("n_rows"), non_null_counts.alias("present"))
        .select("n_rows", explode("present").alias("column_name", "n_present"))
        .selectExpr("column_name", "n_rows", "n_rows - n_present AS n_missing")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the count ``n`` of each non-null value, most frequent first."""
    counts = df.dropna(subset=column).groupBy(column).agg(count("*").alias("n"))
    return counts.orderBy(desc("n"), column)


def estimate_distinct_counts(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Return exact ``n_rows`` and approximate ``n_distinct`` per group, plus a grand total.

    The total row has a null ``group_col``. The estimate has about 1% relative error and is
    unaffected by row order or duplicates.
    """
    estimate = approx_count_distinct(column, DISTINCT_ERROR).alias("n_distinct")
    return df.rollup(group_col).agg(count("*").alias("n_rows"), estimate)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per ``measure``."""
    values = df.unpivot([], list(columns), "measure", "value").dropna(subset="value")
    moments = values.groupBy("measure").agg(
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"),
    )
    stats = moments.join(
        exact_quantiles(values, ["measure"], "value", QUARTILES), "measure"
    )
    measures = create_local_df(df.sparkSession, zip(columns), "measure string")
    return measures.join(stats, "measure", "left").select(
        "measure",
        F.expr("coalesce(n, 0) AS n"),
        "mean",
        "std",
        "min",
        *QUARTILES,
        "max",
    )


class Moments(NamedTuple):
    """Count, mean, population variance, min and max. All but ``n`` are None for empty input."""

    n: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None

    @classmethod
    def pooled(cls, parts: Sequence[Self]) -> Self:
        """Merge partial moments into the moments of the combined data."""
        if not (non_empty := [part for part in parts if part.n]):
            return cls()
        counts, means, variances, minima, maxima = np.transpose(non_empty)
        mean = np.average(means, weights=counts)
        variance = np.average(variances + (means - mean) ** 2, weights=counts)
        return cls(
            int(counts.sum()), *map(float, (mean, variance, minima.min(), maxima.max()))
        )

    def standardised(self, centre: float, scale: float) -> Self:
        """Return the moments of ``(value - centre) / scale``."""
        mean, low, high = (
            (x - centre) / scale for x in (self.mean, self.low, self.high)
        )
        return type(self)(self.n, mean, self.variance / scale**2, low, high)


def elementwise_moments(
    df: DataFrame, array_col: str, group_cols: Sequence[str]
) -> dict[tuple, Moments]:
    """Return the moments of each array element, keyed and sorted by group and position."""
    # With a plain explode, Spark would evaluate each array twice more just to filter out empty ones.
    elements = df.select(
        *group_cols, posexplode_outer(array_col).alias("position", "x")
    )
    aggs = {"n": count, "mean": avg, "variance": var_pop, "low": F.min, "high": F.max}
    moments = elements.groupBy(*group_cols, "position").agg(
        *(f("x").alias(n) for n, f in aggs.items())
    )
    collected = collect_bounded(moments, "entries over all groups", MAX_MOMENTS)
    rows = sorted(row for row in collected if row.position is not None)
    num_keys = len(group_cols) + 1
    return {row[:num_keys]: Moments(*row[num_keys:]) for row in rows}


def leave_one_group_out_moments(
    moments: Mapping[tuple, Moments], groups: Sequence
) -> dict[tuple, Moments]:
    """For each group (the first key field), pool the ``elementwise_moments`` of all other groups."""
    parts = defaultdict(list)
    for (source_group, *subkey), stats in moments.items():
        for group in set(groups) - {source_group}:
            parts[group, *subkey].append(stats)
    return {key: Moments.pooled(parts[key]) for key in sorted(parts)}


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson's ``r`` for each ordered column pair, over its ``n`` pairwise-complete rows.

    ``r`` is null where either column is constant on those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{index}, double({quote_identifier(a)}), double({quote_identifier(b)})"
        for index, (a, b) in enumerate(pairs)
    )
    values = df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    ).dropna()
    # Detect constant columns by min and max, since rounding can make their merged variance nonzero.
    moments = values.groupBy("pair").agg(
        count("*").alias("n"),
        F.expr("min(a) < max(a) AND min(b) < max(b) AS varies"),
        F.expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS r"),
    )
    ordered_pairs = {
        (*names, index)
        for index, pair in enumerate(pairs)
        for names in (pair, pair[::-1])
    }
    schema = "column_a string, column_b string, pair int"
    pairs_df = create_local_df(df.sparkSession, sorted(ordered_pairs), schema)
    return pairs_df.join(moments, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        "CASE WHEN varies THEN if(column_a = column_b, 1D, greatest(-1D, least(1D, r))) END AS r",
    )
