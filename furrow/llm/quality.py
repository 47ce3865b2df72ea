"""Text quality classification using weighted k-nearest neighbours (k-NN).

Each text is represented as a TF-IDF vector of words and word shapes, reduced by latent semantic
analysis (Deerwester et al., 1990). The vectors of a bounded labelled sample are broadcast, and
texts are compared against all of them in batches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, lit, make_valid_utf8, struct, xxhash64

from furrow.llm.arrays import (
    sizes_to_segment_ids,
    run_start_mask,
    hash_int64,
    sort_with_indices,
    normalize_rows,
)
from furrow.llm.frames import repartition_texts, with_text_results
from furrow.llm.sparse import CHUNK_LIMITS, TermCounts, sample_term_counts
from furrow.llm.words import CASED_WORDS, TokenizedTexts, chunks

WORD_BITS = 11
POWER_ITERATIONS = 3

# A word shape encodes the first and last byte classes, a length bucket and a repetition code.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()",
    b"!?",
    b"|-*#$%&+/<=>@_~",
)
LENGTH_LIMITS = (1, 3, 12)
KINDS = len(BYTE_CLASSES) + 1
LENGTHS = len(LENGTH_LIMITS) + 1
REPEATS = 3
WORD_TERMS = 1 << WORD_BITS
SHAPE_TERMS = KINDS * KINDS * LENGTHS * REPEATS
NUM_TERMS = WORD_TERMS + SHAPE_TERMS


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN classifier holding a latent space and the training ``vectors`` and ``labels``."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8000,
        dimensions: int = 48,
        seed: int = 42,
    ) -> Self:
        """Fit on ``labels``, which map a subset of ``doc_id`` values to a ``quality`` of 0 or 1.

        Document frequencies are computed over all ``docs``. The latent axes and training vectors
        come from a hash-based sample of at most ``max_examples`` labelled documents. Null labels
        and labels with no matching document are ignored. Multiple labels per document are averaged.
        """
        idf = _compute_idf(docs)
        doc_labels = (
            labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
        )
        doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        shuffled_labels = doc_labels.withColumn(
            "turn", xxhash64(lit(seed), "doc_id")
        ).sort("turn")
        sampled_labels = broadcast(shuffled_labels.limit(max_examples))
        sample = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = sample_term_counts(sample, _count_terms, max_examples)
        counts = TermCounts(examples, NUM_TERMS)
        axes = _fit_latent_axes(counts, idf, min(dimensions, len(counts)), seed)
        vectors = np.empty((len(counts), axes.shape[1]))
        for rows, dense in counts.blocks():
            vectors[rows] = _project_to_latent(dense, idf, axes)
        return cls(idf, axes, vectors, examples["label"].to_numpy())

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's unit-length latent vector, or a zero vector if it has no words."""
        return _project_to_latent(_count_terms(texts), self.idf, self.axes)

    def transform(self, docs: DataFrame, n_neighbours: int = 15) -> DataFrame:
        """Add a ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5), using only ``text``.

        The score is a vote of the ``n_neighbours`` nearest examples by cosine similarity, including
        ties. A text with no similar examples, such as a null or empty one, gets the mean training
        label, or 0.5 if there are no examples. Each text is scored in full and independently,
        including duplicates. Other columns pass through unless they share a name with an output
        column. Empty input returns no rows.
        """
        sc = docs.sparkSession.sparkContext
        broadcast_model = sc.broadcast((self.idf, self.axes, self.vectors, self.labels))

        def predict_batch(texts: pa.Array) -> list[np.ndarray]:
            idf, axes, vectors, labels = broadcast_model.value
            scores = weighted_knn_vote(
                _project_to_latent(_count_terms(texts), idf, axes) @ vectors.T,
                labels,
                n_neighbours,
            )
            return [scores, (scores >= 0.5).astype(np.int32)]

        inputs = [make_valid_utf8("text")]
        schema = "score double, predicted int"
        return with_text_results(docs, predict_batch, inputs, schema, *CHUNK_LIMITS)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the input rows for which ``transform`` predicts 1, unchanged."""
        predictions = self.transform(docs.select("text", struct("*").alias("row")))
        return predictions.filter("predicted = 1").select("row.*")


def weighted_knn_vote(
    similarities: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Average each row's nearest-neighbour labels, weighted by the odds of their cosine similarity.

    This lets a few close examples of a rare type of low-quality text outweigh many distant ones.
    """
    if not len(labels):
        return np.full(len(similarities), 0.5)
    kth = len(labels) - min(n_neighbours, len(labels))
    thresholds = np.maximum(np.partition(similarities, kth, axis=1)[:, kth], 1e-12)
    rows, neighbours = np.divmod(
        np.flatnonzero(similarities >= thresholds[:, None]), len(labels)
    )
    weights = similarities[rows, neighbours] / (1.05 - similarities[rows, neighbours])
    total_weight = np.bincount(rows, weights, len(similarities))
    scores = np.full(len(similarities), labels.mean())
    positive_weight = np.bincount(rows, weights * labels[neighbours], len(similarities))
    return np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every term."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last entry holds the total document count.
        doc_freqs = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for rows in chunks(batch["text"], *CHUNK_LIMITS):
                doc_freqs[:-1] += np.count_nonzero(
                    _count_terms(batch["text"][rows]), axis=0
                )
        yield pa.record_batch({"term": np.arange(NUM_TERMS + 1), "holders": doc_freqs})

    partial_counts = repartition_texts(docs.select("text")).mapInArrow(
        count_doc_freqs, "term bigint, holders bigint"
    )
    totals = dict(partial_counts.groupBy("term").sum("holders").collect())
    doc_freqs = np.array([totals.get(term, 0) for term in range(NUM_TERMS + 1)])
    return np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1


def _fit_latent_axes(
    counts: TermCounts, idf: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Estimate a basis for the TF-IDF matrix's leading singular vectors by subspace iteration."""
    axes = np.random.default_rng(seed).standard_normal((NUM_TERMS, dimensions))
    for _ in range(POWER_ITERATIONS):
        gram_product = np.zeros_like(axes)
        for _, dense in counts.blocks():
            tf_idf = _tf_idf(dense, idf)
            gram_product += tf_idf.T @ (tf_idf @ axes)
        axes, _ = np.linalg.qr(gram_product)
    return axes


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF, normalising word and shape features separately to weight them equally."""
    weighted = np.sqrt(counts, dtype=np.float64) * idf
    return np.hstack(
        [normalize_rows(features) for features in np.hsplit(weighted, [WORD_TERMS])]
    )


def _project_to_latent(
    counts: np.ndarray, idf: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    # Quantise so that dot products are exact and identical examples tie regardless of batching.
    return np.rint(normalize_rows(_tf_idf(counts, idf) @ axes) * 2**25) / 2**25


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts.of(texts, CASED_WORDS)
    text_indices = sizes_to_segment_ids(words.counts)
    lengths = words.ends - words.starts
    # Hash each word by its length and first eight bytes, ignoring the ASCII case bit.
    byte_windows = np.ndarray(
        len(words.data), "<u8", words.data + bytes(8), strides=(1,)
    )
    unused_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    hashes = hash_int64(
        ((byte_windows[words.starts] | 0x2020202020202020) << unused_bits)
        + lengths.view("u8")
    )
    class_lookup = np.zeros(256, np.int64)
    for class_id, class_bytes in enumerate(BYTE_CLASSES, 1):
        class_lookup[list(class_bytes)] = class_id
    byte_values = np.frombuffer(words.data, np.uint8)
    shapes = (
        class_lookup[byte_values[words.starts]] * KINDS
        + class_lookup[byte_values[words.ends - 1]]
    )
    shapes = shapes * LENGTHS + sum(lengths > limit for limit in LENGTH_LIMITS)
    shapes = shapes * REPEATS + _repetition_codes(hashes, text_indices)
    terms = np.array([(hashes >> 64 - WORD_BITS).view(np.int64), WORD_TERMS + shapes])
    flat_indices = (terms + text_indices * NUM_TERMS).ravel()
    return np.bincount(flat_indices, minlength=len(texts) * NUM_TERMS).reshape(
        len(texts), NUM_TERMS
    )


def _repetition_codes(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return 2 for a word equal to the previous word, 1 if it ends a repeated trigram, else 0."""
    codes = np.zeros(len(hashes), np.int64)
    ends = 2 + np.flatnonzero(text_indices[2:] == text_indices[:-2])
    trigrams = (
        (hashes[ends - 2] * 5 + hashes[ends - 1] * 3 + hashes[ends]) >> 32
    ).view(np.int64)
    keys, order = sort_with_indices(text_indices[ends] << 32 | trigrams)
    codes[ends[order[~run_start_mask(keys)]]] = 1
    codes[1:][(hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])] = 2
    return codes
