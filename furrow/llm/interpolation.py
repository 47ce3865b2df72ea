"""Component estimates for an interpolated n-gram model, and EM fitting of its mixture weights."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import distinct_with_inverse

# bucket = (number of context lengths seen) * OCTAVES + (bit length of the longest one's count)
OCTAVES = 64
MAX_EM_STEPS = 300
EM_TOLERANCE = 1e-7
TOKENS_PER_BATCH = 1 << 16

# Each token's bucket, and one row of probabilities per component: uniform, unigram and so on.
Estimates = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CorpusStats:
    """The model order and the training corpus's text count, token count and vocabulary size."""

    order: int
    texts: int
    tokens: int
    vocabulary: int


def iter_estimates(
    counts: Sequence[np.ndarray],
    is_text_start: np.ndarray,
    n_texts: int,
    n_tokens: np.ndarray,
    corpus: CorpusStats,
) -> Iterator[Estimates]:
    """Yield buckets and component probabilities for consecutive batches of tokens.

    ``counts[n - 1]`` holds the count of the n-gram ending at each token, in a corpus of ``n_texts``
    texts and ``n_tokens`` tokens. This is also the next token's context count, since every word is
    followed by exactly one token. Where ``is_text_start`` is true, the context is the start of a
    text, which occurs once per text.
    """
    contexts = [
        n_tokens,
        *(np.where(is_text_start, n_texts, np.roll(c, 1)) for c in counts[:-1]),
    ]
    for start in range(0, len(is_text_start), TOKENS_PER_BATCH):
        batch = slice(start, start + TOKENS_PER_BATCH)
        buckets = np.zeros(len(is_text_start[batch]), np.int64)
        probs = np.full((corpus.order + 1, len(buckets)), 1 / (corpus.vocabulary + 1))
        for order, (count, context) in enumerate(zip(counts, contexts), 1):
            probs[order] = count[batch] / np.maximum(context[batch], 1)
            np.putmask(
                buckets,
                context[batch] > 0,
                order * OCTAVES + np.frexp(context[batch])[1],
            )
        yield buckets, probs


def event_schema(order: int) -> str:
    """Return the output schema of ``count_held_out_events`` as a DDL string."""
    return ", ".join(
        [
            "bucket bigint",
            "cell bigint",
            *(f"{n} double" for n in _share_column_names(order)),
        ]
    )


def count_held_out_events(batches: Iterable[Estimates], order: int) -> pa.Table:
    """Count held-out tokens by bucket and by the ratios between their estimates.

    EM needs only those ratios. Tokens whose ratios fall in the same power-of-two bins share a cell,
    which stores the sum of their normalised estimates. The number of cells is bounded regardless
    of corpus size.
    """
    keys = [np.empty(0, np.int64)]
    sums = [np.empty((order + 1, 0))]
    for cells, probs in batches:
        shares = probs / probs.sum(axis=0)
        for log2_bin in 1 - np.frexp(np.maximum(shares, 2.0 ** (1 - OCTAVES)))[1]:
            cells = cells * OCTAVES + log2_bin
        cells, shares = _sum_by_key(cells, shares)
        keys.append(cells)
        sums.append(shares)
    cells, shares = _sum_by_key(np.concatenate(keys), np.hstack(sums))
    key_columns = dict(
        zip(("bucket", "cell"), np.divmod(cells, OCTAVES ** (order + 1)))
    )
    return pa.table(key_columns | dict(zip(_share_column_names(order), shares)))


def fit_mixture_weights(events: DataFrame, order: int) -> np.ndarray:
    """Return one row of mixture weights per bucket, fitted independently on the executors.

    A bucket with no held-out tokens falls back to the nearest frequency bucket with the same
    context length.
    """
    share_cols = _share_column_names(order)

    def fit_bucket(cells: pa.Table) -> pa.Table:
        bucket, cells = cells["bucket"][0].as_py(), cells.sort_by("cell")
        shares = np.column_stack(
            [cells[name] for name in share_cols[: bucket // OCTAVES + 1]]
        )
        return pa.table({"bucket": [bucket], "weights": [run_em(shares)]})

    cells = events.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in share_cols)
    )
    fitted = cells.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket bigint, weights array<double>"
    )
    weights_by_bucket = dict(fitted.collect())
    weights = np.zeros(((order + 1) * OCTAVES, order + 1))
    for bucket, row in enumerate(weights):
        n_contexts = bucket // OCTAVES
        candidates = sorted(
            other for other in weights_by_bucket if other // OCTAVES == n_contexts
        )
        nearest = min(candidates, key=lambda other: abs(other - bucket), default=None)
        row[: n_contexts + 1] = weights_by_bucket.get(nearest, 1 / (n_contexts + 1))
    return weights


def run_em(cells: np.ndarray) -> np.ndarray:
    """Estimate mixture weights by EM, given one row of summed normalised estimates per cell.

    Each component gets a pseudocount of one so that no weight is zero.
    """
    token_counts = cells.sum(axis=1)
    weights = np.full(cells.shape[1], 1 / cells.shape[1])
    for _ in range(MAX_EM_STEPS):
        smoothed_counts = weights * (token_counts / (cells @ weights) @ cells) + 1
        previous = weights
        weights = smoothed_counts / smoothed_counts.sum()
        if np.abs(weights - previous).max() < EM_TOLERANCE:
            break
    return weights


def _share_column_names(order: int) -> list[str]:
    return [f"share_{component}" for component in range(order + 1)]


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, inverse = distinct_with_inverse(keys)
    return distinct_keys, np.array([np.bincount(inverse, row) for row in rows], float)
