"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. One logistic classifier per bit is trained on hashed byte
n-grams to separate the languages that have the bit set from the rest. A text is assigned the
language whose codeword has the lowest loss, with each bit's loss weighted by that bit's reliability
for the language (loss-weighted decoding; Escalera, Pujol and Radeva, 2008).
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from furrow.llm.arrays import sizes_to_segment_ids, normalize_rows
from furrow.llm.frames import with_text_results
from furrow.llm.sparse import (
    CHUNK_LIMITS,
    DENSE_BATCH_ROWS,
    TermCounts,
    sample_term_counts,
)
from furrow.llm.words import ALPHABETIC_WORDS, SPACE, TokenizedTexts
from furrow.operators.frames import collect_bounded, create_local_df

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
TERM_BITS = 14
MAX_EXHAUSTIVE = 6
CODE_DRAWS = 200
TRAINING_STEPS = 300
LEARNING_RATE, MOMENTUM = 4.0, 0.9

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one codeword per language and one linear model per bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = 6000, seed: int = 42) -> Self:
        """Train on the full ``text`` and the ``lang`` label of at most ``max_examples`` rows.

        Sampling is hash-based and stratified, with an equal quota per language. Rows with a null
        language or no letters are skipped.
        """
        labelled = docs.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
        sizes = collect_bounded(labelled.groupBy("lang").count(), "languages")
        rates = [
            (language, max_examples / len(sizes) / size) for language, size in sizes
        ]
        rates = create_local_df(docs.sparkSession, rates, "lang string, rate double")
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2.0**53
        )
        sampled = labelled.join(broadcast(rates), "lang").withColumn(
            "turn", uniform / col("rate")
        )
        sampled = sampled.filter((col("turn") < 1) & col("text").rlike(r"\p{L}"))
        examples = sampled.select("turn", "lang", "text")
        return cls._from_examples(
            sample_term_counts(examples, _count_ngrams, max_examples), seed
        )

    @classmethod
    def _from_examples(cls, examples: pa.Table, seed: int) -> Self:
        rng = np.random.default_rng(seed)
        languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
        codewords = build_error_correcting_code(len(languages), rng)
        counts = TermCounts(examples, 1 << TERM_BITS)
        bits = codewords[labels]
        weights = _fit_logistic_weights(counts, bits, rng)
        n_correct = np.ones(codewords.shape)
        for rows, dense in counts.blocks():
            np.add.at(
                n_correct,
                labels[rows],
                _counts_to_features(dense) @ weights * bits[rows] > 0,
            )
        return cls(
            languages.tolist(),
            codewords,
            weights,
            n_correct / n_correct.sum(axis=1, keepdims=True),
        )

    def transform(self, docs: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, using only the full text.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties
        resolve to the language that sorts first. Texts that are null or have no letters are
        labelled ``und``, marked ambiguous and scored 0, as are all texts if the model has no
        languages. Rows are scored independently, including duplicates. Other columns pass through
        unless an output column has the same name. Empty input returns no rows.
        """
        weights = self.weights.astype(np.float64)

        def predict(texts: pa.Array) -> list[np.ndarray]:
            counts = _count_ngrams(texts)
            scores = np.zeros((len(texts), len(self.languages) + 2))
            scorable = counts.any(axis=1) & bool(self.languages)
            # Round off floating-point noise that depends on a row's position in the matrix product.
            scores[scorable, 2:] = self.decode(
                _counts_to_features(counts[scorable]) @ weights
            ).round(9)
            second, best = np.sort(scores, axis=1)[:, -2:].T
            labels = np.array([UNDETERMINED, UNDETERMINED, *self.languages], object)
            return [
                labels[scores.argmax(axis=1)],
                best,
                ~scorable | (best - second < min_score_gap),
            ]

        return with_text_results(
            docs, predict, [make_valid_utf8("text")], _PREDICTION_SCHEMA, *CHUNK_LIMITS
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to language scores by a softmax over negative weighted losses."""
        losses = sum(
            np.logaddexp(0, -bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (1, -1)
        )
        # Two codewords differ in about half their bits, so doubling restores a margin's scale.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def build_error_correcting_code(n_classes: int, rng: np.random.Generator) -> np.ndarray:
    """Build one codeword of +1 and -1 values per class.

    Up to ``MAX_EXHAUSTIVE`` classes, use an exhaustive code with one bit per binary split.
    Otherwise, sample random codes and choose the one with the largest minimum Hamming distance.
    """
    if n_classes <= MAX_EXHAUSTIVE:
        splits = np.arange(1, 1 << max(n_classes - 1, 0))
        return (splits >> np.arange(n_classes)[:, None] & 1) * np.float32(2) - 1
    balanced = np.tile(
        np.arange(n_classes)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(n_classes)),
    )
    codes = (rng.permuted(balanced, axis=0) for _ in range(CODE_DRAWS))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max()
    )


def _fit_logistic_weights(
    counts: TermCounts, bits: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit one column of weights per bit using stochastic gradient descent with momentum."""
    weights, velocity = np.zeros((2, 1 << TERM_BITS, bits.shape[1]), np.float32)
    if bits.size:
        sample_indices = rng.integers(
            len(counts), size=TRAINING_STEPS * DENSE_BATCH_ROWS
        )
        for step, (rows, dense) in enumerate(counts.blocks(sample_indices)):
            features = _counts_to_features(dense)
            targets = bits[rows].astype(np.float32)
            errors = (targets - np.tanh(features @ weights / 2)) / 2
            velocity = MOMENTUM * velocity + features.T @ errors / len(rows)
            weights += LEARNING_RATE * (1 - step / TRAINING_STEPS) * velocity
    return weights


def _counts_to_features(counts: np.ndarray) -> np.ndarray:
    return normalize_rows(np.sqrt(counts))


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count hashed byte n-grams in each text's lowercased words; all zero if it has no letters."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), ALPHABETIC_WORDS)
    data, word_offsets = words.single_spaced()
    text_offsets = word_offsets[words.bounds]
    padding = max(NGRAM_BYTES) - 1
    # Pad each text with leading spaces so its n-grams do not depend on adjacent texts.
    padded_bytes = np.insert(
        np.frombuffer(data, np.uint8), np.repeat(text_offsets, padding), SPACE
    )
    rows = sizes_to_segment_ids(np.diff(text_offsets) + padding) << TERM_BITS
    ngrams, terms = np.zeros(len(rows), np.uint32), []
    for length in range(1, max(NGRAM_BYTES) + 1):
        ngrams = ngrams << 8 | padded_bytes[length - 1 :][: len(rows)]
        if length in NGRAM_BYTES:
            terms.append(
                rows
                + ((ngrams ^ ngrams >> 13) * np.uint32(0x9E3779B1) >> 32 - TERM_BITS)
            )
    counts = np.bincount(np.concatenate(terms), minlength=len(texts) << TERM_BITS)
    counts = counts.reshape(len(texts), -1)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    counts[~has_letter.to_numpy(zero_copy_only=False)] = 0
    return counts
