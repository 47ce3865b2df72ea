"""Tests for language ID: error-correcting output codes, decoding and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import queries
from furrow.llm.language_id import LanguageIdentifier, build_error_correcting_code
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows, collect_sorted_rows


def generate_language_text(language, seed, n_words=30):
    """Generate text in a synthetic language with its own syllables over a shared alphabet."""
    letter_pairs = np.random.default_rng(language).choice([*"aeiouktsnréж"], (25, 2))
    syllables = np.random.default_rng([language, seed]).choice(
        list(map("".join, letter_pairs)), (n_words, 3)
    )
    return " ".join(map("".join, syllables))


@pytest.mark.parametrize(("classes", "distance"), [(2, 1), (4, 4), (6, 16), (20, 14)])
def test_corrects_bit_errors_below_half_the_hamming_distance(classes, distance):
    code = build_error_correcting_code(classes, np.random.default_rng(0))
    assert (
        (code[:, None] != code).sum(axis=2) + 99 * np.eye(classes)
    ).min() >= distance
    corrupted = code * np.where(np.arange(code.shape[1]) < (distance - 1) // 2, -3, 3)
    identifier = LanguageIdentifier(
        [], code, None, np.full(code.shape, 1 / code.shape[1])
    )
    assert identifier.decode(corrupted).argmax(axis=1).tolist() == list(range(classes))


def test_decode_downweights_unreliable_bits():
    code = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    uniform = LanguageIdentifier([], code, None, np.full((2, 2), 0.5))
    weighted = LanguageIdentifier([], code, None, np.array([[0.9, 0.1]] * 2))
    assert (uniform.decode(margins).argmax(), weighted.decode(margins).argmax()) == (
        1,
        0,
    )


def test_learns_imbalanced_classes_and_flags_mixed_language_text(spark):
    sizes = [600, *[20] * 8]
    rows = [
        (n, generate_language_text(k, n), f"l{k}")
        for k, size in enumerate(sizes)
        for n in range(size)
    ]
    identifier = LanguageIdentifier.fit(
        make_documents_df(spark, rows), max_examples=200
    )
    test_rows = [(k, generate_language_text(k, 999).upper()) for k in range(9)]
    mixed_row = (9, " ".join(generate_language_text(k, 998) for k in (1, 2, 3)))
    predictions_df = identifier.transform(
        make_documents_df(spark, [*test_rows, mixed_row])
    )
    actual = collect_sorted_rows(
        predictions_df.select("doc_id", "lang_pred", "ambiguous")
    )
    assert actual[:9] == [(k, f"l{k}", False) for k in range(9)]
    assert actual[9][2]


def test_edge_case_rows_are_classified_independently(spark, odd_docs):
    docs_df = odd_docs.union(make_documents_df(spark, [(8, "12 ☃ !?")]))
    identifier = LanguageIdentifier.fit(docs_df)
    columns = ["doc_id", "lang_pred", F.round("score", 4)]
    actual = identifier.transform(docs_df.coalesce(1)).select(columns).collect()
    assert_same_rows(
        identifier.transform(docs_df.repartition(7)).select(columns), actual
    )
    undetermined = {
        (doc_id, score) for doc_id, language, score in actual if language == "und"
    }
    assert undetermined == {(doc_id, 0) for doc_id in (1, 2, 3, 8, None)}
    assert len(actual) == docs_df.count() and all(0 <= row[2] <= 1 for row in actual)


def test_single_language_and_empty_training_sets(spark, no_docs):
    docs_df = make_documents_df(spark, [(1, "some words", "en")])
    for train_df, expected in ((docs_df, ("en", 1)), (no_docs, ("und", 0))):
        identifier = LanguageIdentifier.fit(train_df)
        assert collect_sorted_rows(
            identifier.transform(docs_df).select("lang_pred", "score")
        ) == [expected]
        assert identifier.transform(no_docs).isEmpty()


def test_job_predicts_language_of_held_out_documents(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    actual = (
        queries.document_languages(spark, medium_dir).join(docs_df, "doc_id").toPandas()
    )
    assert len(actual) == 1000 and 0.15 < actual.held_out.mean() < 0.25
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() > 0.98
