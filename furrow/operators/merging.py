"""Tree aggregation of large per-task partial results, such as weights or histograms.

Shuffling them as one row per number would cost far more than computing them. They are shuffled
as serialized blobs instead, and merged in a tree to limit the fan-in of each reducer.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

FAN_IN = 16


def tree_merge(
    partials_df: DataFrame,
    keys: Sequence[str],
    tasks: int,
    merge: Callable[[list[bytes]], bytes],
) -> DataFrame:
    """Reduce serialized ``part`` values from up to ``tasks`` tasks to at most ``FAN_IN`` per key."""

    def merge_group(rows: pa.Table) -> pa.Table:
        columns = {name: rows[name][:1] for name in keys}
        return pa.table(
            columns
            | {"part": [merge(sorted_parts(rows))], "source": rows["target"][:1]}
        )

    parts = partials_df.select(*keys, "part", spark_partition_id().alias("source"))
    while tasks > FAN_IN:
        tasks = math.ceil(tasks / FAN_IN)
        grouped = parts.withColumn("target", col("source") % tasks).groupBy(
            *keys, "target"
        )
        parts = grouped.applyInArrow(merge_group, parts.schema)
    return parts


def sorted_parts(rows: pa.Table) -> list[bytes]:
    """Return one key's partial results from ``tree_merge`` in deterministic order."""
    return rows.sort_by("source")["part"].to_pylist()
