"""Mix sources to target weights using systematic sampling.

Within a source, the cumulative sum of expected copies assigns each document an interval. After one
random offset per source, a document is emitted once for each integer in its interval. Documents are
sorted by size, so the sampled word count differs from the target by less than the size of the
source's longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from furrow.llm.frames import replicate_rows, row_key, repartition_texts
from furrow.operators.frames import materialize_summary
from furrow.operators.joins import join_null_safe, join_summary
from furrow.operators.ranking import with_summary_cumsum, with_exclusive_cumsum
from furrow.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal addition is exact, so copy counts do not depend on the cumulative sum's partitioning.
DECIMAL_TYPE = "decimal(18, 12)"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` in code point order, nulls last."""
    sources = docs.select("source", lit(1).alias("one")).distinct()
    ranked = with_summary_cumsum(sources, "one", "rank", asc_nulls_last("source"))
    weights = lit([float(weight) for weight in pattern])
    index = col("rank") % len(pattern)
    return ranked.select("source", get(weights, index.cast("int")).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each row of ``doc_id``, ``source`` and ``text`` to sample.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weight``. Each
    target is capped at ``max_repeats`` times the source size, and the excess is redistributed by
    weight. Returns one row per input row: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, the source's ``target``, ``copies``, and the join ``key`` for ``apply_mix``.

    Null or empty texts have size 0, and long texts are never truncated. A null source is treated
    as a regular source. Sources with no words or no positive weight get no copies, and multiple
    weights for a source are summed. Duplicate rows and null ids count as separate documents, and
    ties in size are broken by hash. The result is deterministic given the rows and ``seed``. Other
    columns are ignored, and empty input returns no rows.
    """
    if budget < 0 or max_repeats <= 0:
        raise ValueError(
            "The budget cannot be negative, and max_repeats must be positive."
        )
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    texts = repartition_texts(docs.select("doc_id", "source", "text"))
    key = row_key("source", "text").alias("key")
    doc_sizes = materialize(texts.select("doc_id", "source", word_count, key))
    sources = join_null_safe(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")),
        ["source"],
        "left",
    )
    sources = materialize_summary(
        sources.withColumn("weight", expr("greatest(nanvl(weight, 0D), 0D)"))
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    doc_rates = join_summary(
        doc_sizes, _allocate_budget(sources, budget, max_repeats), ["source"]
    ).withColumns(
        {
            "expected": sampling_rate.cast(DECIMAL_TYPE),
            "place": col("size") + _uniform_hash("key", seed),
        }
    )
    cumulative = with_exclusive_cumsum(
        doc_rates, "expected", "before", ["place", "key"], by=["source"]
    )
    start = col("before").cast("decimal(30, 12)") + _uniform_hash("source", seed).cast(
        DECIMAL_TYPE
    )
    copies = (
        (floor(start + col("expected")) - floor(start)).cast("bigint").alias("copies")
    )
    return cumulative.select(
        "doc_id", "source", "size", "source_size", "target", copies, "key"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows passed to ``plan_mix`` according to ``plan``, keeping all columns.

    Copies are split evenly among duplicate rows. Heavily replicated rows are spread across tasks.
    """
    copy_counts = plan.groupBy("key").agg(
        F.sum("copies").alias("copies"), count("*").alias("twins")
    )
    return replicate_rows(docs, row_key("source", "text"), copy_counts)


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate words by weighted water-filling until the budget is met or all sources are capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _uniform_hash(column: str, seed: int) -> Column:
    """Hash the column value and seed to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), column), 32) / 2.0**32
