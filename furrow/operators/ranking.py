"""Row numbers and prefix sums within groups of any size.

A window partitioned by group puts the whole group in one task. Here rows are range-partitioned
into buckets, numbered within each bucket, and offset by the row count of the preceding buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
)

from furrow.functions.sql_text import typed_literal, quote_identifier
from furrow.operators.frames import content_hash, materialize_summary
from furrow.operators.joins import join_summary
from furrow.session import task_slots
from furrow.sources.scratch import with_stable_ids

BUCKETS_PER_SLOT = 8
SPARE_RANGE_BUCKETS = 4096
DUPLICATES_PER_CHUNK = 10_000


def number_duplicates(
    df: DataFrame, output: str, chunk: int = DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Number identical rows from 0, making every row unique regardless of input order.

    Duplicates are counted before the shuffle. Those beyond a row's first ``chunk`` are regenerated
    in chunks distributed across the cluster.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    overflow = (
        counts.filter(col("_copies") > chunk)
        .withColumn(
            "_first", expr(f"explode(sequence({chunk}L, _copies - 1, {chunk}L))")
        )
        .repartition(task_slots(df.sparkSession), *df.columns, "_first")
    )
    chunks = counts.withColumn("_first", lit(0)).unionByName(overflow)
    duplicate_index = expr(
        f"explode(sequence(_first, least(_first + {chunk}, _copies) - 1))"
    )
    return chunks.select(*df.columns, duplicate_index.alias(output))


def with_content_ids(df: DataFrame, output: str) -> DataFrame:
    """Add a deterministic 64-bit id based on row content. Duplicate rows get distinct ids."""
    numbered = number_duplicates(df, "_copy")
    return numbered.select(
        *df.columns, content_hash(numbered, numbered.columns).alias(output)
    )


@dataclass(frozen=True)
class BucketedOrdering:
    """A per-group row ordering in which ``_bucket`` is non-decreasing when sorted by ``order``."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]

    @classmethod
    def shuffled(
        cls, df: DataFrame, by: Sequence[str], key: Sequence[str], seed: int
    ) -> Self:
        """Order rows pseudo-randomly by hashing the first column of a unique key with ``seed``."""
        bucket_bits = (task_slots(df.sparkSession) * BUCKETS_PER_SLOT).bit_length()
        hashed = df.withColumn("_draw", content_hash(df, key[:1], seed))
        bucketed = hashed.withColumn("_bucket", shiftright("_draw", 64 - bucket_bits))
        return cls(bucketed, by, ["_draw", *key])

    @classmethod
    def sorted(cls, df: DataFrame, by: Sequence[str], key: str) -> Self:
        """Order rows by a unique numeric key."""
        slots = task_slots(df.sparkSession)
        n_buckets = max(min(slots * BUCKETS_PER_SLOT, SPARE_RANGE_BUCKETS), slots)
        probabilities = [index / n_buckets for index in range(1, n_buckets)]
        bounds = sorted(set(df.approxQuantile(key, probabilities, 0.25 / n_buckets)))
        return cls(df.withColumn("_bucket", _count_below(bounds, key)), by, [key])

    def sizes(self) -> DataFrame:
        """Return each group's row count as ``_size``."""
        return self._buckets.filter("_offset = 0").select(*self.by, "_size")

    def numbered(self) -> DataFrame:
        """Return the rows with their zero-based ``_position`` and their group's ``_size``."""
        return self._numbered(self._buckets)

    def flag_first(
        self, quota: Column, output: str, group_stats: DataFrame | None = None
    ) -> DataFrame:
        """Add a boolean column marking the first ``quota`` rows of each group.

        ``quota`` may reference columns of ``group_stats``. Only the bucket containing the cutoff
        is sorted; the other rows are not shuffled.
        """
        buckets = (
            join_summary(self._buckets, group_stats, self.by)
            if group_stats
            else self._buckets
        )
        buckets = buckets.withColumn("_quota", quota)
        cutoff_buckets = buckets.filter(
            "_quota > _offset AND _quota <= _offset + _rows"
        )
        cutoff_rows = self._numbered(cutoff_buckets).filter("_position = _quota - 1")
        cutoffs = cutoff_rows.select(*self.by, struct(*self.order).alias("_last"))
        is_within_quota = coalesce(struct(*self.order) <= col("_last"), lit(False))
        return join_summary(self.rows, cutoffs, self.by, "left").withColumn(
            output, is_within_quota
        )

    @cached_property
    def _buckets(self) -> DataFrame:
        window = Window.partitionBy(*self.by)
        counts = self.rows.groupBy(*self.by, "_bucket").agg(count("*").alias("_rows"))
        offset = F.sum("_rows").over(window.orderBy("_bucket")) - col("_rows")
        return materialize_summary(
            counts.withColumns(
                {"_offset": offset, "_size": F.sum("_rows").over(window)}
            )
        )

    def _numbered(self, buckets: DataFrame) -> DataFrame:
        keys = [*self.by, "_bucket"]
        bucket_row_number = row_number().over(
            Window.partitionBy(*keys).orderBy(*self.order)
        )
        joined = join_summary(self.rows, buckets, keys)
        return joined.withColumn("_position", col("_offset") + bucket_row_number - 1)


def with_exclusive_cumsum(
    df: DataFrame,
    value_col: str,
    output: str,
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, excluding the current row.

    The first ``order`` column must be numeric. It is split into range buckets of similar size.
    Each bucket is summed separately and offset by the total of the preceding buckets, so a group
    of any size is distributed across many tasks.
    """

    def exclusive_cumsum(
        column: str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - col(column)

    bucketed = BucketedOrdering.sorted(df, by, order[0]).rows
    keys = [*by, "_bucket"]
    totals = bucketed.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        *keys, exclusive_cumsum("_total", by, ["_bucket"]).alias("_offset")
    )
    cumsum = col("_offset") + exclusive_cumsum(value_col, keys, order)
    return join_summary(bucketed, offsets, keys).select(
        *df.columns, cumsum.alias(output)
    )


def with_summary_cumsum(
    summary: DataFrame, value_col: str, output: str, *order: Column | str
) -> DataFrame:
    """Add the exclusive cumulative sum of ``value_col`` to a summary. ``order`` must be unique."""
    materialized = materialize_summary(summary)
    if materialized.isLocal():
        cumsum = F.sum(value_col).over(
            Window.partitionBy(isnull(value_col)).orderBy(*order)
        )
        return materialized.coalesce(1).withColumn(output, cumsum - col(value_col))
    indexed = with_stable_ids(materialized.sort(*order), "_place")
    return with_exclusive_cumsum(indexed, value_col, output, ["_place"]).drop("_place")


def _count_below(bounds: Sequence[float], value_col: str) -> Column:
    """Count the sorted ``bounds`` below a column's value using binary search."""
    steps = ", ".join(str(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1))
    bound = f"try_element_at({typed_literal(bounds, 'array<double>')}, _count + _step)"
    next_count = (
        f"if({bound} < double({quote_identifier(value_col)}), _count + _step, _count)"
    )
    return expr(f"aggregate(array({steps}), 0, (_count, _step) -> {next_count})")
