"""Classifiers that predict a harvest's yield band: low, medium or high for its crop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, when

from furrow.functions.voting import plurality_vote
from furrow.ml.learner import Predictor
from furrow.ml.network_state import training_status
from furrow.operators.frames import create_local_df
from furrow.operators.splits import TEST
from furrow.plans.bands import BAND
from furrow.plans.datasets import CLASSIFICATION, TaskDataset, load_or_prepare_dataset
from furrow.plans.experiments import BAGGED_NETWORKS, BAND_NETWORK, NAIVE_BAYES, KNN
from furrow.plans.harvests import HARVEST_KEY
from furrow.session import map_concurrently

OUTPUT_COLUMNS = [*HARVEST_KEY, BAND, "split"]


def _prepare_scoring_rows(dataset: TaskDataset, only_test: bool = False) -> DataFrame:
    """Return all rows. With ``only_test``, training rows get null features and are not scored."""
    features = col("scaled_features")
    scoring_features = when(col("split") == TEST, features) if only_test else features
    return dataset.rows.select(
        *OUTPUT_COLUMNS, scoring_features.alias("scaled_features")
    )


def _predict_labels(
    model: Predictor,
    dataset: TaskDataset,
    extra_col: Column | str,
    only_test: bool = False,
) -> DataFrame:
    scored = model.transform(_prepare_scoring_rows(dataset, only_test)).select(
        *OUTPUT_COLUMNS, "prediction", extra_col
    )
    return dataset.classes.decoder("prediction").transform(scored)


def naive_bayes_band_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save Gaussian naive Bayes, and predict the most probable band for every row."""
    outputs, dataset = load_or_prepare_dataset(
        spark, data_dir, output_dir, CLASSIFICATION
    )
    probability = array_max("probabilities").alias("probability")
    return _predict_labels(NAIVE_BAYES.fit_base(outputs, dataset), dataset, probability)


def knn_band_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each test row's band as the most frequent among its five nearest training rows."""
    outputs, dataset = load_or_prepare_dataset(
        spark, data_dir, output_dir, CLASSIFICATION
    )
    votes = expr("array_size(filter(neighbours, x -> x.label = prediction)) AS votes")
    return _predict_labels(
        KNN.fit_base(outputs, dataset), dataset, votes, only_test=True
    )


def mlp_band_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an MLP with 100 hidden units, and predict band probabilities for every row."""
    outputs, dataset = load_or_prepare_dataset(
        spark, data_dir, output_dir, CLASSIFICATION
    )
    return _predict_labels(
        BAND_NETWORK.fit_base(outputs, dataset), dataset, "probabilities"
    )


def bagged_mlp_band_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save ten MLPs on bootstrap samples, and average their band probabilities."""
    outputs, dataset = load_or_prepare_dataset(
        spark, data_dir, output_dir, CLASSIFICATION
    )
    return _predict_labels(
        BAGGED_NETWORKS.fit_base(outputs, dataset), dataset, "probabilities"
    )


def band_vote_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each test row's band by plurality vote of the naive Bayes, k-NN and MLP models."""
    _, dataset = load_or_prepare_dataset(spark, data_dir, output_dir, CLASSIFICATION)
    learners_by_col = {
        f"vote_{experiment.name}": experiment.learner
        for experiment in (NAIVE_BAYES, KNN, BAND_NETWORK)
    }
    learners = [
        learner.with_settings(prediction_col=vote_col)
        for vote_col, learner in learners_by_col.items()
    ]
    # Each model appends its vote as a column, avoiding joins that could mismatch or duplicate rows.
    df = _prepare_scoring_rows(dataset, only_test=True)
    for model in map_concurrently(
        spark, lambda learner: learner.fit(dataset.train), learners
    ):
        df = model.transform(df).drop("probabilities", "neighbours")
    df = df.select(
        *OUTPUT_COLUMNS,
        *learners_by_col,
        plurality_vote(list(learners_by_col)).alias("prediction"),
    )
    for column in (*learners_by_col, "prediction"):
        df = dataset.classes.decoder(column).transform(df)
    return df


def mlp_loss_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the band MLP's loss and accuracy per training round, resuming any interrupted run."""
    outputs, dataset = load_or_prepare_dataset(
        spark, data_dir, output_dir, CLASSIFICATION
    )
    progress_file = outputs.progress("band_network.npz")
    model = BAND_NETWORK.fit_base(outputs, dataset, progress_file=progress_file)
    history = model.history()
    n_train = dataset.train.count()
    max_passes = BAND_NETWORK.learner.settings.max_passes
    rows = [
        (
            index,
            passes,
            n_train,
            loss,
            accuracy,
            training_status(history[: index + 1], max_passes),
        )
        for index, (passes, loss, accuracy) in enumerate(history)
    ]
    schema = "round int, passes int, n_train bigint, loss double, accuracy double, status string"
    return create_local_df(spark, rows, schema)
