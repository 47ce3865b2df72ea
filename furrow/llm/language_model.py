"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability mixes a uniform distribution with the maximum-likelihood estimate of each
order. Mixture weights are bucketed by the longest context seen in training and its frequency,
binned by powers of two. They are fitted by expectation-maximisation on leave-one-out predictions:
each training document is subtracted from the counts and predicted from the rest.

The counts cover every n-gram of every training text and remain distributed: each block of documents
fetches the totals for its own n-grams, which are keyed by 63-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from furrow.llm import arrays
from furrow.llm.frames import repartition_texts
from furrow.llm.interpolation import (
    CorpusStats,
    iter_estimates,
    event_schema,
    count_held_out_events,
    fit_mixture_weights,
)
from furrow.llm.ngram_counts import FAN_IN, aggregate_corpus_counts, unpack_totals
from furrow.llm.words import SPACED_WORDS, TokenizedTexts, chunks
from furrow.operators.frames import union_all
from furrow.session import eager_shuffle_cleanup, task_slots
from furrow.sources.scratch import ScratchTable, materialize

MAX_ORDER = 5
BLOCK_BYTES = 3 << 20

# Words never contain spaces, so this marker cannot collide with a real word.
END_OF_TEXT = b" "

_SCORE_SCHEMA = (
    "trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    trains: Column | None = None,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Train on the rows where ``trains`` is true (all rows by default), then score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Returns ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the whole text: ``base_score`` from a unigram
    model with add-one smoothing and ``score`` from the interpolated model. All out-of-vocabulary
    words share one extra vocabulary entry.

    A null or empty text has only the end-of-text token, and a null ``trains`` is treated as false.
    Duplicate rows and null IDs are counted and scored normally. A text longer than ``block_bytes``
    gets its own block. With no training rows, every token is out of vocabulary and both scores are
    0. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
    spark = docs.sparkSession
    id_type = docs.select("doc_id").dtypes[0][1]
    is_training = lit(True) if trains is None else coalesce(trains, lit(False))
    texts = repartition_texts(
        docs.select("doc_id", is_training.alias("trains"), "text")
    )
    with eager_shuffle_cleanup(spark):
        blocks = ScratchTable(_build_token_blocks(texts, id_type, block_bytes))
        n_blocks, n_texts, n_tokens = blocks.rows.selectExpr(
            "count(*)",
            "coalesce(sum(train_texts), 0)",
            "coalesce(sum(train_tokens), 0)",
        ).first()
        counts = {
            n: ScratchTable(
                aggregate_corpus_counts(
                    blocks.rows, partial(_count_block_ngrams, order=n), n_blocks, fan_in
                )
            )
            for n in range(order, 0, -1)
        }
        vocab_size = counts[1].rows.agg(F.sum("n_keys")).first()[0] or 0
        corpus = CorpusStats(order, n_texts, n_tokens, vocab_size)
        totals = union_all(
            table.rows.withColumn("n", lit(n)) for n, table in counts.items()
        )
        grouped = (
            df.repartition(task_slots(spark), "block").groupBy("block")
            for df in (blocks.rows, totals)
        )
        cogrouped = next(grouped).cogroup(next(grouped))

        def count_events(block: pa.Table, ngram_totals: pa.Table) -> pa.Table:
            return _evaluate_held_out(block, ngram_totals, corpus)

        def score(block: pa.Table, ngram_totals: pa.Table) -> pa.Table:
            return _score_block(block, ngram_totals, corpus, weights)

        weights = fit_mixture_weights(
            cogrouped.applyInArrow(count_events, event_schema(order)), order
        )
        result = materialize(
            cogrouped.applyInArrow(score, f"doc_id {id_type}, {_SCORE_SCHEMA}")
        )
    for table in (blocks, *counts.values()):
        table.drop()
    return result


def _build_token_blocks(texts: DataFrame, id_type: str, block_bytes: int) -> DataFrame:
    """Return one row per block of texts, with tokens encoded as indices into its word hashes."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _encode_block(batch[rows])
                for rows in chunks(batch["text"], block_bytes)
            )

    schema = (
        f"doc_ids array<{id_type}>, trains binary, lengths binary, tokens binary, hashes binary, "
        "train_texts bigint, train_tokens bigint"
    )
    return texts.mapInArrow(tokenize, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _encode_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.of(rows["text"], SPACED_WORDS)
    token_ids, vocabulary = words.numbered()
    terms = [END_OF_TEXT, *vocabulary.to_pylist()]
    trains = rows["trains"].to_numpy(zero_copy_only=False)
    lengths = words.counts + 1
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "trains": [arrays.pack(trains)],
            "lengths": [arrays.pack(lengths)],
            "tokens": [arrays.pack(np.insert(token_ids + 1, words.bounds[1:], 0))],
            "hashes": [
                np.fromiter(map(xxhash.xxh64_intdigest, terms), "<u8").tobytes()
            ],
            "train_texts": [int(trains.sum())],
            "train_tokens": [int(lengths[trains].sum())],
        }
    )


class _TokenBlock:
    """The unpacked tokens of a stored block."""

    COLUMNS = ["trains", "lengths", "tokens", "hashes"]

    def __init__(self, row: dict):
        self.trains = arrays.unpack(row["trains"]).astype(bool)
        self.lengths = arrays.unpack(row["lengths"])
        self.firsts = arrays.sizes_to_offsets(self.lengths)[:-1]
        self.training = np.repeat(self.trains, self.lengths)
        self._hashes = np.frombuffer(row["hashes"], "<u8")
        self._tokens = arrays.unpack(row["tokens"])

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys and the key index of the n-gram ending at each token."""
        if order == 1:
            keys, inverse = arrays.distinct_with_inverse(
                (self._hashes >> 1).view(np.int64)
            )
            return keys, inverse[self._tokens]
        keys = token_hashes = self._hashes[self._tokens]
        for _ in range(order - 1):
            contexts = np.roll(keys, 1)
            contexts[self.firsts] = 0
            keys = arrays.hash_int64(contexts) ^ token_hashes
        return arrays.distinct_with_inverse((keys >> 1).view(np.int64))

    def counts(self, totals: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count and key index of the n-gram ending at each token."""
        _, ngram_ids = self.ngrams(order)
        return (
            unpack_totals(totals.filter(pc.equal(totals["n"], order)))[ngram_ids],
            ngram_ids,
        )


def _count_block_ngrams(row: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    block = _TokenBlock(row)
    keys, ngram_ids = block.ngrams(order)
    return keys, np.bincount(ngram_ids[block.training], minlength=len(keys))


def _evaluate_held_out(
    block_table: pa.Table, totals: pa.Table, corpus: CorpusStats
) -> pa.Table:
    """Evaluate each order on the training tokens, leaving their own text out of the counts."""
    block = _TokenBlock(block_table.select(_TokenBlock.COLUMNS).to_pylist()[0])
    text_ids = arrays.sizes_to_segment_ids(block.lengths)[block.training]
    remaining_counts = []
    for order in range(1, corpus.order + 1):
        counts, ngram_ids = block.counts(totals, order)
        _, pair_ids = arrays.distinct_with_inverse(
            text_ids * len(ngram_ids) + ngram_ids[block.training]
        )
        remaining_counts.append(
            counts[block.training] - np.bincount(pair_ids)[pair_ids]
        )
    remaining_tokens = corpus.tokens - block.lengths[text_ids]
    batches = iter_estimates(
        remaining_counts,
        arrays.run_start_mask(text_ids),
        corpus.texts - 1,
        remaining_tokens,
        corpus,
    )
    return count_held_out_events(batches, corpus.order)


def _score_block(
    block_table: pa.Table, totals: pa.Table, corpus: CorpusStats, weights: np.ndarray
) -> pa.Table:
    block = _TokenBlock(block_table.select(_TokenBlock.COLUMNS).to_pylist()[0])
    counts = [block.counts(totals, order)[0] for order in range(1, corpus.order + 1)]
    is_text_start = arrays.run_start_mask(arrays.sizes_to_segment_ids(block.lengths))
    n_tokens = np.broadcast_to(corpus.tokens, len(is_text_start))
    interpolated_probs = [
        (weights.T[:, buckets] * probs).sum(axis=0)
        for buckets, probs in iter_estimates(
            counts, is_text_start, corpus.texts, n_tokens, corpus
        )
    ]
    add_one_probs = (counts[0] + 1) / (corpus.tokens + corpus.vocabulary + 1)
    return pa.table(
        {
            "doc_id": pc.list_flatten(block_table["doc_ids"]),
            "trains": block.trains,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.firsts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), corpus.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), block.firsts),
            "score": np.add.reduceat(
                np.log10(np.concatenate(interpolated_probs)), block.firsts
            ),
        }
    )
