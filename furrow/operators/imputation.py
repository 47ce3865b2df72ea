"""Mean imputation: global, per group, or with hierarchical fallback to coarser levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from furrow.operators.joins import join_null_safe, join_summary

NO_LEVEL = "none"


def _weighted_mean(column: str, weight: str | None) -> Column:
    if weight is None:
        return avg(column)
    observed_weight = when(col(column).isNotNull(), col(weight))
    return try_divide(F.sum(col(column) * observed_weight), F.sum(observed_weight))


def fill_with_mean(
    df: DataFrame,
    columns: Sequence[str],
    among: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Replace each column's nulls with its mean. An all-null column stays null.

    Pass ``among`` to compute the means from a cheaper DataFrame, in which each row represents
    ``weight`` rows of ``df``.
    """
    means = (
        (df if among is None else among)
        .agg(*(_weighted_mean(name, weight) for name in columns))
        .first()
    )
    return df.withColumns(
        {name: coalesce(name, lit(m)) for name, m in zip(columns, means)}
    )


def fill_with_group_mean(
    df: DataFrame, column: str, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Replace nulls with their group's mean, optionally weighted, if the group has one."""
    means_df = (
        df.dropna(subset=column)
        .groupBy(*keys)
        .agg(_weighted_mean(column, weight).alias("_mean"))
    )
    filled_df = join_summary(df, means_df, keys, "left").withColumn(
        column, coalesce(column, "_mean")
    )
    return filled_df.drop("_mean")


def level_means(
    df: DataFrame, value_col: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the count ``n`` and ``mean`` of ``value_col`` at each grouping level in one scan.

    Keys that a ``level`` does not use are null. Each mean is over input rows, not subgroup means.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    # Pre-aggregate, because grouping sets duplicate their input once per level.
    totals_df = df.groupBy(*keys).agg(
        count(value_col).alias("_n"), F.sum(value_col).alias("_total")
    )
    level_names = []
    for name, level in levels.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level
        )
        level_names.append(when(F.grouping_id() == grouping_id, name))
    return totals_df.groupingSets(
        [list(level) for level in levels.values()], *keys
    ).agg(
        coalesce(*level_names).alias("level"),
        F.sum("_n").alias("n"),
        try_divide(F.sum("_total"), F.sum("_n")).alias("mean"),
    )


def with_fallback_mean(
    df: DataFrame,
    means_df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    output_col: str,
    level_col: str,
) -> DataFrame:
    """Add each row's first non-null mean from ``level_means`` and the name of its level."""
    joined_df = df
    for name, keys in levels.items():
        level_df = means_df.filter(col("level") == name).select(
            *keys, col("mean").alias(f"_{name}")
        )
        # Only the finest level is expected to scale with the input size.
        join = join_null_safe if joined_df is df else join_summary
        joined_df = join(joined_df, level_df, keys, "left")
    matched_levels = [when(col(f"_{name}").isNotNull(), name) for name in levels]
    return joined_df.select(
        *df.columns,
        coalesce(*(f"_{name}" for name in levels)).alias(output_col),
        coalesce(*matched_levels, lit(NO_LEVEL)).alias(level_col),
    )
