"""Evaluation of three external classifiers and their voting ensembles."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from furrow.functions.voting import (
    majority_vote_or_default,
    plurality_vote,
    count_non_null_votes,
    count_votes_for,
)
from furrow.operators import metrics
from furrow.operators.frames import create_local_df, materialize_summary
from furrow.sources.outputs import Outputs, write_table
from furrow.sources.tables import VOTERS, VOTES
from furrow.sources.text_formats import write_json_records

# The binary ensemble predicts the first class if it has a majority, and otherwise the second.
CLASSES = ("A", "B")
ENSEMBLE = "ensemble"
BY_CLASSIFIER = ["classifier"]


def with_ensemble(cases: DataFrame) -> DataFrame:
    """Add the binary majority vote as the column ``ensemble``."""
    return cases.withColumn(ENSEMBLE, majority_vote_or_default(*CLASSES, VOTERS))


def unpivot_votes(cases: DataFrame, classifiers: Sequence[str]) -> DataFrame:
    """Unpivot labelled cases to one row per case and ``classifier``, with its ``vote``."""
    return cases.dropna(subset="y_true").unpivot(
        "y_true", list(classifiers), "classifier", "vote"
    )


def _fill_missing_classifiers(
    scores: DataFrame, classifiers: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row with zero counts for each classifier that has no usable cases."""
    classifiers_df = create_local_df(
        scores.sparkSession, zip(classifiers), "classifier string"
    )
    return classifiers_df.join(scores, BY_CLASSIFIER, "left").fillna(
        0, list(count_cols)
    )


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = unpivot_votes(VOTES.read(spark, data_dir), VOTERS)
    return metrics.confusion_counts(votes, "y_true", "vote", BY_CLASSIFIER)


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's multiclass plurality vote and the number of classifiers that agree."""
    predictions = VOTES.read(spark, data_dir).withColumn(
        "prediction", plurality_vote(VOTERS)
    )
    return predictions.select(
        "id_caso",
        "prediction",
        count_non_null_votes(VOTERS).alias("n_votes"),
        count_votes_for(col("prediction"), VOTERS).alias("n_agree"),
        F.expr("if(y_true IS NULL, NULL, prediction <=> y_true) AS correct"),
    )


def vote_ensemble_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each case's binary majority vote, and compare the ensemble with its members."""
    cases = with_ensemble(VOTES.read(spark, data_dir))
    evaluated = cases.withColumn("correct", col(ENSEMBLE) == col("y_true"))
    ensemble_votes = write_table(
        evaluated, Outputs.at(spark, output_dir).result("ensemble_votes")
    )
    count_conditions = {"n_cases": "true", "n_correct": "vote = y_true"}
    confusion_conditions = {
        f"{actual}_as_{vote}".lower(): f"y_true = '{actual}' AND vote = '{vote}'"
        for actual, vote in product(CLASSES, CLASSES)
    }
    agg_exprs = {
        name: F.expr(f"sum(if({condition}, n, 0))")
        for name, condition in (count_conditions | confusion_conditions).items()
    }
    classifiers = (*VOTERS, ENSEMBLE)
    scores = (
        unpivot_votes(ensemble_votes, classifiers)
        .groupBy("classifier", "y_true", "vote")
        .agg(count("*").alias("n"))
        .groupBy("classifier")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    accuracy = try_divide("n_correct", "n_cases").alias("accuracy")
    all_scores = _fill_missing_classifiers(scores, classifiers, list(agg_exprs))
    return all_scores.select(
        "classifier", *count_conditions, accuracy, *confusion_conditions
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's confusion matrix, including zero-count cells."""
    return metrics.confusion_matrix(_confusion_counts(spark, data_dir), BY_CLASSIFIER)


def classifier_macro_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy and macro precision, recall and F1 per classifier; write them as JSON."""
    scores = metrics.overall_scores(_confusion_counts(spark, data_dir), BY_CLASSIFIER)
    all_scores = _fill_missing_classifiers(scores, VOTERS, ["n"]).select(
        "classifier", "n", *metrics.MACRO_SCORES
    )
    report = materialize_summary(all_scores)
    write_json_records(
        report, Outputs.at(spark, output_dir).result("classifier_metrics")
    )
    return report


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's precision, recall, F1 and support per class, with summary rows."""
    return metrics.classification_report(
        _confusion_counts(spark, data_dir), BY_CLASSIFIER
    )
