"""Tests for prepared datasets against NumPy and for single-model jobs on held-out data."""

import numpy as np
import pytest

from furrow.ml.stage import load_model
from furrow.operators.frames import create_local_df
from furrow.plans import (
    band_models,
    datasets,
    features,
)
from furrow.plans.datasets import (
    CATEGORIES,
    CLASSIFICATION,
    NUMERIC_FEATURES,
    REGRESSION,
)
from furrow.plans.features_sql import FEATURES
from furrow.plans.harvests import HARVEST_KEY, YIELD
from furrow.sources import tables
from furrow.sources.outputs import Outputs
from tests.support import add_file, assert_same_rows, run_sql

CLASS_NAMES = np.array(["Alto", "Baixo", "Médio"])


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def sets(spark, medium_dir, output_dir):
    prepared_pdf = datasets.prepare_datasets(spark, medium_dir, output_dir).toPandas()
    return dict(list(prepared_pdf.groupby("task")))


@pytest.fixture(scope="module")
def feature_rows(medium_dir):
    return run_sql(FEATURES, medium_dir).to_pandas()


@pytest.fixture(scope="module")
def run(spark, medium_dir, output_dir, sets):
    """Return a function that runs a job on the stored datasets and caches its result."""
    results = {}

    def run_cached(job):
        if job not in results:
            results[job] = job(spark, medium_dir, output_dir).toPandas()
        return results[job]

    return run_cached


def copy_sources_with_production(data_dir, target_dir, production_sql):
    """Copy the source tables, replacing the production table with the result of `production_sql`."""
    for table in tables.FEATURE_SOURCES:
        sql = production_sql if table is tables.PRODUCTION else f"FROM {table.name}"
        add_file(target_dir, table, run_sql(sql, data_dir))
    return str(target_dir)


def iter_row_tuples(pdf, *columns):
    return pdf[list(columns)].itertuples(index=False)


def held_out(pdf):
    return pdf[pdf.split == "test"]


def r2_score(pdf):
    return 1 - ((pdf.prediction - pdf[YIELD]) ** 2).mean() / pdf[YIELD].var(ddof=0)


@pytest.mark.parametrize("task", [REGRESSION, CLASSIFICATION])
def test_datasets_contain_all_complete_rows_encoded_with_training_statistics(
    sets, feature_rows, task
):
    pdf = sets[task]
    complete_pdf = feature_rows.dropna(subset=NUMERIC_FEATURES)
    indicators = [
        complete_pdf[c] == v
        for c in CATEGORIES
        for v in sorted(set(complete_pdf[c]))[1:]
    ]
    expected = np.column_stack(
        [complete_pdf[[*HARVEST_KEY, YIELD, *NUMERIC_FEATURES]], *indicators]
    )
    vectors = np.stack(pdf.features)
    assert_same_rows(
        np.hstack([pdf[[*HARVEST_KEY, YIELD]], vectors]).tolist(), expected.tolist()
    )

    train_numeric = vectors[pdf.split == "train", :14]
    vectors[:, :14] = (
        vectors[:, :14] - train_numeric.mean(axis=0)
    ) / train_numeric.std(axis=0)
    assert np.allclose(np.stack(pdf.scaled_features), vectors, rtol=0, atol=1e-9)
    assert (CLASS_NAMES[pdf.class_code] == pdf.classe_desempenho).all()
    for _, crop_pdf in pdf.groupby("id_cultura"):
        band_indices = np.searchsorted(
            np.quantile(crop_pdf[YIELD], [0.333, 0.666]), crop_pdf[YIELD]
        )
        assert (
            np.array(["Baixo", "Médio", "Alto"])[band_indices]
            == crop_pdf.classe_desempenho
        ).all()

    assert len(held_out(pdf)) == -(-len(pdf) // 5)
    stratify_cols = (
        ["id_cultura", "class_code"] if task == CLASSIFICATION else "id_cultura"
    )
    for _, stratum_pdf in pdf.groupby(stratify_cols):
        assert (
            abs(
                len(held_out(stratum_pdf))
                - len(held_out(pdf)) * len(stratum_pdf) / len(pdf)
            )
            < 1
        )


@pytest.mark.parametrize("task", [REGRESSION, CLASSIFICATION])
def test_datasets_rebuilt_from_sources_match_stored_datasets(
    spark, medium_dir, sets, task
):
    columns = [*HARVEST_KEY, YIELD, "split"]
    _, dataset = datasets.load_or_prepare_dataset(spark, medium_dir, None, task)
    assert_same_rows(
        dataset.rows.select(*columns), iter_row_tuples(sets[task], *columns)
    )


def test_split_and_encode_raises_on_category_unseen_in_training(spark):
    numeric_schema = ", ".join(
        f"{name} double" for name in [*HARVEST_KEY, YIELD, *NUMERIC_FEATURES]
    )
    rows = [(*[n] * 18, "soja", f"region {n}") for n in range(5)]
    df = create_local_df(
        spark, rows, f"{numeric_schema}, cultura string, regiao string"
    )
    with pytest.raises(ValueError, match="unseen in training"):
        datasets.split_and_encode(df, REGRESSION)


@pytest.mark.parametrize(
    ("job", "least_accuracy"),
    [
        (band_models.naive_bayes_band_model, 0.5),
        (band_models.knn_band_model, 0.6),
        (band_models.mlp_band_model, 0.65),
        (band_models.bagged_mlp_band_model, 0.65),
        (band_models.band_vote_ensemble, 0.6),
    ],
)
def test_band_models_exceed_minimum_accuracy_on_test_set(
    run, sets, job, least_accuracy
):
    scored_pdf = run(job)
    columns = [*HARVEST_KEY, "classe_desempenho", "split"]
    assert_same_rows(
        iter_row_tuples(scored_pdf, *columns),
        iter_row_tuples(sets[CLASSIFICATION], *columns),
    )
    test_pdf = held_out(scored_pdf)
    assert (test_pdf.prediction == test_pdf.classe_desempenho).mean() > least_accuracy


def test_knn_band_model_matches_brute_force(run, sets):
    pdf = sets[CLASSIFICATION]
    train_pdf = pdf[pdf.split == "train"]
    expected = []
    points = np.stack(train_pdf.scaled_features)
    labels = train_pdf.class_code.to_numpy()
    for *key, vector in iter_row_tuples(held_out(pdf), *HARVEST_KEY, "scaled_features"):
        votes = np.bincount(
            labels[np.lexsort((labels, np.linalg.norm(points - vector, axis=1)))[:5]]
        )
        expected.append((*key, CLASS_NAMES[votes.argmax()], int(votes.max())))
    scored_pdf = run(band_models.knn_band_model).dropna(
        subset=["prediction", "votes"], how="all"
    )
    assert_same_rows(
        iter_row_tuples(scored_pdf, *HARVEST_KEY, "prediction", "votes"), expected
    )


def test_naive_bayes_reports_posterior_of_predicted_band(run, sets):
    pdf = sets[CLASSIFICATION]
    vectors = np.stack(pdf.scaled_features)
    is_train = (pdf.split == "train").to_numpy()
    log_scores = []
    for class_code in range(3):
        class_vectors = vectors[is_train & (pdf.class_code == class_code)]
        variance = (
            class_vectors.var(axis=0) + 1e-9 * vectors[is_train].var(axis=0).max()
        )
        deviance = (vectors - class_vectors.mean(axis=0)) ** 2 / variance + np.log(
            variance
        )
        log_scores.append(np.log(len(class_vectors)) - deviance.sum(axis=1) / 2)
    expected = pdf.assign(
        probability=1 / np.exp(log_scores - np.max(log_scores, axis=0)).sum(axis=0)
    )
    actual = run(band_models.naive_bayes_band_model)
    assert_same_rows(
        *(
            iter_row_tuples(result, *HARVEST_KEY, "probability")
            for result in (actual, expected)
        )
    )


def test_ensemble_votes_match_base_model_predictions(run):
    ensemble_pdf = held_out(run(band_models.band_vote_ensemble))
    base_models = {
        "vote_naive_bayes": band_models.naive_bayes_band_model,
        "vote_knn": band_models.knn_band_model,
        "vote_mlp": band_models.mlp_band_model,
    }
    for vote_col, job in base_models.items():
        expected = iter_row_tuples(held_out(run(job)), *HARVEST_KEY, "prediction")
        assert_same_rows(
            iter_row_tuples(ensemble_pdf, *HARVEST_KEY, vote_col), expected
        )
    assert (
        ensemble_pdf[list(base_models)].mode(axis=1)[0] == ensemble_pdf.prediction
    ).all()


def test_saved_classifier_predicts_band_labels_from_raw_features(
    spark, run, output_dir
):
    expected = iter_row_tuples(
        run(band_models.bagged_mlp_band_model), *HARVEST_KEY, "prediction"
    )
    model = load_model(spark, f"{output_dir}/models/classification/bagged_mlp_base")
    scored_df = model.transform(
        features.read_feature_csv(Outputs.at(spark, output_dir))
    )
    assert_same_rows(scored_df.select(*HARVEST_KEY, "prediction").dropna(), expected)


def test_loss_curve_converges_to_mlp_band_model_training_loss(run):
    curve_pdf = run(band_models.mlp_loss_curve).sort_values("round")
    scored_pdf = run(band_models.mlp_band_model)
    assert curve_pdf["round"].tolist() == list(range(len(curve_pdf)))
    assert curve_pdf.passes.iloc[0] == 0 and (curve_pdf.passes.diff()[1:] > 0).all()
    assert curve_pdf.status.tolist() == ["running"] * (len(curve_pdf) - 1) + [
        "converged"
    ]
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    true_class_probs = np.stack(train_pdf.probabilities)[
        train_pdf.classe_desempenho.to_numpy()[:, None] == CLASS_NAMES
    ]
    assert curve_pdf.loss.iloc[-1] == pytest.approx(
        -np.log(true_class_probs).mean(), rel=1e-6
    )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (band_models.band_vote_ensemble, 0),
        (datasets.prepare_datasets, 0),
    ],
)
def test_jobs_handle_empty_input(spark, empty_dir, job, n_rows):
    assert len(job(spark, empty_dir).collect()) == n_rows
