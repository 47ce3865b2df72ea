"""Row-level ensemble voting over classifier prediction columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, lit, struct, when


def count_votes_for(label: Column, vote_cols: Sequence[str]) -> Column:
    """Count the ``vote_cols`` that equal ``label``; nulls never match."""
    return sum(when(F.col(col) == label, 1).otherwise(0) for col in vote_cols)


def count_non_null_votes(vote_cols: Sequence[str]) -> Column:
    """Count the ``vote_cols`` that are not null."""
    return sum(F.col(col).isNotNull().cast("int") for col in vote_cols)


def plurality_vote(vote_cols: Sequence[str]) -> Column:
    """Return the most frequent non-null vote (the smallest on a tie), or null if all are null."""
    tallies = [
        struct(
            (-count_votes_for(F.col(col), vote_cols)).alias("rank"),
            F.col(col).alias("vote"),
        )
        for col in vote_cols
    ]
    return array_min(array(*tallies))["vote"]


def majority_vote_or_default(
    label: str, default: str, vote_cols: Sequence[str]
) -> Column:
    """Return ``label`` if more than half of all ``vote_cols`` equal it, otherwise ``default``."""
    return when(
        count_votes_for(lit(label), vote_cols) * 2 > len(vote_cols), label
    ).otherwise(default)
