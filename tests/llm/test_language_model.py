"""Tests for the interpolated n-gram model against a plain Python reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from furrow.llm import queries
from furrow.llm.interpolation import run_em
from furrow.llm.language_model import score_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    whitespace_tokenize,
)
from tests.support import assert_same_rows, collect_sorted_rows

END_TOKEN = " "
EXACT_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
ROWS = [
    (n, generate_text(n, 10 + n, 25) + " good night all" * (n % 3)) for n in range(90)
]


def reference_unigram_scores(rows, is_train):
    tokenized = [(row[0], [*whitespace_tokenize(row[1]), END_TOKEN]) for row in rows]
    counts = Counter(
        token for doc_id, tokens in tokenized if is_train(doc_id) for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def extract_ngrams(text):
    """Return each token's unigram, bigram and trigram as (context, token) pairs."""
    tokens = [None, None, *whitespace_tokenize(text), END_TOKEN]
    positions = range(2, len(tokens))
    return [
        [(tuple(tokens[i - n : i]), tokens[i]) for n in range(3)] for i in positions
    ]


def count_ngrams(texts):
    ngram_counts = Counter(
        ngram for text in texts for ngrams in extract_ngrams(text) for ngram in ngrams
    )
    return ngram_counts, Counter(context for context, _ in ngram_counts.elements())


def reference_interpolated_scores(train_texts, texts):
    """Score texts using deleted interpolation, without aggregating the held-out tokens."""
    uniform_prob = 1 / (
        len({word for text in train_texts for word in whitespace_tokenize(text)}) + 2
    )

    def estimate_components(ngrams, ngram_counts, context_counts):
        seen = [ngram for ngram in ngrams if context_counts[ngram[0]]]
        bucket = len(seen), context_counts[seen[-1][0]].bit_length()
        return bucket, np.array(
            [
                uniform_prob,
                *(ngram_counts[ngram] / context_counts[ngram[0]] for ngram in seen),
            ]
        )

    corpus_counts = count_ngrams(train_texts)
    held_out = defaultdict(list)
    for text in train_texts:
        remaining_counts = [
            total - doc_counts
            for total, doc_counts in zip(corpus_counts, count_ngrams([text]))
        ]
        for bucket, estimates in (
            estimate_components(ngrams, *remaining_counts)
            for ngrams in extract_ngrams(text)
        ):
            held_out[bucket].append(estimates / estimates.sum())
    weights = {
        bucket: run_em(np.array(held_out[bucket])) for bucket in sorted(held_out)
    }

    def interpolate_probability(ngrams):
        (order, count_bits), estimates = estimate_components(ngrams, *corpus_counts)
        return (
            weights[min(weights, key=lambda b: (b[0] != order, abs(b[1] - count_bits)))]
            @ estimates
        )

    return [
        sum(
            math.log10(interpolate_probability(ngrams))
            for ngrams in extract_ngrams(text)
        )
        for text in texts
    ]


def test_em_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.8, 0.1], [0.2, 0.1, 0.7]]).T
    token_counts = 1e6 * components @ [0.5, 0.3, 0.2]
    weighted_probs = (
        components / components.sum(axis=1, keepdims=True) * token_counts[:, None]
    )
    assert run_em(weighted_probs) == pytest.approx([0.5, 0.3, 0.2], abs=1e-4)


def test_scores_match_reference_deleted_interpolation(spark):
    actual = collect_sorted_rows(
        score_texts(make_documents_df(spark, ROWS), expr("doc_id % 5 > 0"))
    )
    texts = [text for _, text in ROWS]
    expected = reference_interpolated_scores([text for n, text in ROWS if n % 5], texts)
    assert [row[-1] for row in actual] == pytest.approx(expected, rel=0.01)


def test_scores_are_independent_of_block_size_and_fan_in(spark):
    docs_df = make_documents_df(spark, ROWS)
    is_train = expr("doc_id % 5 > 0")
    small_blocks_df = score_texts(
        docs_df.repartition(3), is_train, block_bytes=1000, fan_in=4
    )
    assert_same_rows(small_blocks_df, score_texts(docs_df, is_train))


def test_edge_case_rows(odd_docs):
    scores_df = score_texts(odd_docs, col("doc_id") != 7)
    assert_same_rows(
        scores_df.select(EXACT_COLUMNS),
        reference_unigram_scores(EDGE_CASE_ROWS, lambda k: k not in (7, None)),
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_empty_input_and_empty_training_set(spark, no_docs):
    assert score_texts(no_docs).isEmpty()
    untrained_df = score_texts(
        make_documents_df(spark, [(1, "a b")]), lit(False), order=2
    )
    assert collect_sorted_rows(untrained_df) == [(1, False, 3, 0, 0, 0, 0)]


def test_job_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = collect_sorted_rows(
        pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    scores_df = queries.language_model_scores(spark, medium_dir)
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_same_rows(scores_df.select(EXACT_COLUMNS), expected)
    base_score, model_score = (
        scores_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert base_score < model_score < 0.7 * base_score
