"""Sparse hashed term vectors for a bounded sample of texts, used to fit a classifier."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    make_valid_utf8,
    monotonically_increasing_id,
)

from furrow.llm.arrays import build_list_array, sizes_to_segment_ids, concat_ranges
from furrow.llm.frames import with_text_results
from furrow.sources.scratch import ScratchTable

# Terms are counted in dense matrices; these per-chunk byte and row limits keep them small.
CHUNK_LIMITS = (1 << 18, 128)
DENSE_BATCH_ROWS = 128


def sample_term_counts(
    sample_df: DataFrame, count_terms: Callable[[pa.Array], np.ndarray], limit: int
) -> pa.Table:
    """Collect the first ``limit`` rows by ``turn``, replacing ``text`` with sparse term counts.

    ``count_terms`` returns a count vector per text, whose non-zero entries become the ``terms`` and
    ``counts`` arrays. This bounds the size of each collected row regardless of text length.
    """

    def compute_sparse_counts(texts: pa.Array) -> list[pa.Array]:
        matrix = count_terms(texts)
        text_indices, terms = np.nonzero(matrix)
        columns = (
            pa.array(values.astype(np.int32))
            for values in (terms, matrix[text_indices, terms])
        )
        return [
            build_list_array(text_indices, column, len(texts)) for column in columns
        ]

    schema = "terms array<int>, counts array<int>"
    counts_df = with_text_results(
        sample_df,
        compute_sparse_counts,
        [make_valid_utf8("text")],
        schema,
        *CHUNK_LIMITS
    )
    counts_df = counts_df.drop("text").withColumn(
        "example", monotonically_increasing_id()
    )
    staged = ScratchTable(counts_df)
    sort_cols = [name for name in ("turn", *sample_df.columns) if name != "text"]
    selected_ids_df = staged.rows.sort(*sort_cols).select("example").limit(limit)
    rows = staged.rows.join(broadcast(selected_ids_df), "example").toArrow()
    staged.drop()
    return rows.sort_by([(name, "ascending") for name in sort_cols])


class TermCounts:
    """A sparse matrix of ``sample_term_counts`` output, converted to dense in small batches."""

    def __init__(self, rows: pa.Table, num_features: int):
        terms = rows["terms"].combine_chunks()
        counts = rows["counts"].combine_chunks()
        self._terms = terms.flatten().to_numpy()
        self._counts = counts.flatten().to_numpy()
        self._bounds = terms.offsets.to_numpy()
        self._width = num_features

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def blocks(
        self, order: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and dense counts, for all rows or those in ``order``."""
        order = np.arange(len(self)) if order is None else order
        for start in range(0, len(order), DENSE_BATCH_ROWS):
            row_indices = order[start : start + DENSE_BATCH_ROWS]
            sizes = self._bounds[row_indices + 1] - self._bounds[row_indices]
            entry_indices = concat_ranges(self._bounds[row_indices], sizes)
            dense = np.zeros((len(row_indices), self._width), np.float32)
            dense[sizes_to_segment_ids(sizes), self._terms[entry_indices]] = (
                self._counts[entry_indices]
            )
            yield row_indices, dense
