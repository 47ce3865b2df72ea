"""Equi-joins and cogroups for null keys, hot keys and per-group summaries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from furrow.functions.sql_text import quote_identifier
from furrow.operators.frames import materialize_summary
from furrow.session import task_slots

# Maximum size of a model or index that can be broadcast.
BROADCAST_BYTES = 64 << 20

HOT_KEY_ROWS = 200_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner or left join, keeping the left side's join keys."""
    renamed = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in renamed.items()
    )
    joined = left.join(right.withColumnsRenamed(renamed), expr(condition), how)
    return joined.drop(*renamed.values())


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group summary to ``rows`` using null-safe equality.

    The summary is materialized and counted first. Otherwise Spark would shuffle all the rows
    before discovering that it can broadcast. A small summary is broadcast. A large one is stored
    as a table, which lets adaptive query execution (AQE) handle skewed join keys.
    """
    summary_df = materialize_summary(summary)
    return join_null_safe(
        rows, broadcast(summary_df) if summary_df.isLocal() else summary_df, on, how
    )


@dataclass(frozen=True)
class HotKeys:
    """Join key values in a fact table that have too many rows for one task.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not the
    case when the lookup ends in an aggregate or another join. This class salts those joins.
    """

    column: str
    values: list

    @classmethod
    def find(cls, facts: DataFrame, column: str, rows: int = HOT_KEY_ROWS) -> "HotKeys":
        """Find the keys with more than ``rows`` rows."""
        return cls.among(facts.groupBy(column).count(), column, "count", rows)

    @classmethod
    def among(
        cls, counts: DataFrame, column: str, count_col: str, rows: int = HOT_KEY_ROWS
    ) -> "HotKeys":
        """Find the keys whose precomputed ``count_col`` exceeds ``rows``.

        The number of keys is capped at the number of task slots. Any further key has less than
        one task's even share of the rows, so it is joined without salting.
        """
        hot_keys = (
            counts.filter(col(count_col) > rows).orderBy(desc(count_col)).select(column)
        )
        return cls(
            column, [row[0] for row in hot_keys.take(task_slots(counts.sparkSession))]
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Run an inner or left join, salting hot keys to spread their rows across tasks."""
        join = join_null_safe if null_safe else DataFrame.join
        if not self.values:
            return join(facts, lookup, list(on), how)
        key = col(self.column)
        is_hot = key.isin(self.values) | (key.isNull() & lit(None in self.values))
        num_salts = when(is_hot, task_slots(facts.sparkSession)).otherwise(1)
        # Salting by partition ID also spreads duplicate rows, and is stable across task retries.
        salted = facts.withColumn("_lane", spark_partition_id() % num_salts)
        replicated = lookup.withColumn(
            "_lane", explode(sequence(lit(0), num_salts - 1))
        )
        return join(salted, replicated, [*on, "_lane"], how).drop("_lane")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size)) <= threshold


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a fact table to a lookup table, salting hot keys to avoid skew.

    Unless the lookup is broadcast, finding the hot keys costs an extra scan of the fact table.
    """
    hot_keys = HotKeys(key, []) if fits_broadcast(lookup) else HotKeys.find(facts, key)
    return hot_keys.join(facts, lookup, [key], how, null_safe)


def cogroup_in_lanes(
    probes: DataFrame,
    held: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    load: Column,
    spread_by: str,
    tasks: int,
) -> DataFrame:
    """Run a salted cogroup, calling ``function(probes, held)`` for keys present on both sides.

    Only the build side, ``held``, must be bounded per key. ``load`` is the fraction of one call's
    capacity that a probe row uses. A key whose total load exceeds 1 is split into salt buckets
    (lanes). Its build rows are replicated to each, and its probes are hashed by ``spread_by``.
    """
    # Broadcast explicitly: there are fewer hot keys than calls, but Spark cannot infer that and
    # would shuffle both sides twice.
    hot_keys = broadcast(
        probes.groupBy(*keys)
        .agg(ceil(F.sum(load)).alias("_lanes"))
        .filter(col("_lanes") > 1)
    )
    num_salts = coalesce("_lanes", lit(1))

    def group_by_salted_key(df: DataFrame, salt: Column):
        salted = df.join(hot_keys, list(keys), "left").select(
            *df.columns, salt.alias("_lane")
        )
        return salted.repartition(tasks, *keys, "_lane").groupBy(*keys, "_lane")

    def apply_if_matched(probe_rows: pa.Table, build_rows: pa.Table) -> pa.Table:
        has_both_sides = len(probe_rows) and len(build_rows)
        return function(probe_rows, build_rows) if has_both_sides else pa.table({})

    probe_groups = group_by_salted_key(probes, pmod(xxhash64(spread_by), num_salts))
    build_groups = group_by_salted_key(held, explode(sequence(lit(0), num_salts - 1)))
    return probe_groups.cogroup(build_groups).applyInArrow(apply_if_matched, schema)
