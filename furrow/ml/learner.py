"""Base classes for learners and their fitted models.

A learner can fit multiple models in the same passes over the data: one per group of rows for
cross-validation, and one per hyperparameter candidate for grid search.
"""

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    avg,
    col,
    explode,
    expr,
    get,
    lit,
    stddev_pop,
)

from furrow.functions.scalars import value_at_index, group_id_or_default, index_of
from furrow.ml.encoding import StandardizerModel
from furrow.ml.stage import Setting, Stage
from furrow.operators.frames import collect_bounded
from furrow.operators.splits import SEED

Hyperparameters = Mapping[str, Any]
OUTPUTS_COL = "_outputs"


class GroupSummary(NamedTuple):
    """A group's training row count and, for regression, its label statistics."""

    rows: int
    low: float = 0.0
    high: float = 1.0
    mean: float = 0.0
    deviation: float = 1.0


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (``group``, ``key``, ``label``, ``vector``) and their metadata.

    For classification, ``label`` is an index into ``classes``. For regression, ``classes`` is None.
    """

    rows: DataFrame
    groups: dict[int, GroupSummary]
    width: int
    classes: list | None

    @property
    def largest_group(self) -> int:
        """The number of training rows in the largest group."""
        return max((group.rows for group in self.groups.values()), default=0)


def replicate_for_training_folds(
    df: DataFrame, fold_col: str, folds: Sequence[int]
) -> DataFrame:
    """Replicate each row to every fold except its own, setting ``fold_col`` to the target fold."""
    other_folds = array_remove(lit(list(folds)).cast("array<int>"), col(fold_col))
    return df.withColumn(fold_col, explode(other_folds))


class _ModelParams(Stage):
    features_col = Setting(
        "features", "an ARRAY<DOUBLE>; rows where it is null are passed over"
    )
    group_col = Setting(None, "a number from 0; each group gets a model of its own")
    prediction_col = Setting("prediction", "the predicted value or class")


class Learner(_ModelParams, Estimator):
    """Base estimator whose model adds a prediction and, for classification, ``probabilities``."""

    label_col = Setting("label", "what to predict")
    key_col = Setting(
        "row_id", "a BIGINT that tells rows apart, for random draws and ties"
    )
    seed = Setting(SEED, "the seed of all random draws")
    classifies = True

    def for_one_use(self) -> "Learner":
        """Return this learner with a hint that its model will only be saved or applied once."""
        return self

    def refits_alongside(self, dataset: DataFrame) -> bool:
        """Return whether a search should fit every candidate on all rows instead of refitting.

        If true, the model supports extracting the best candidate's fit with ``only``.
        """
        return False

    def fit_candidates(
        self, dataset: DataFrame, candidates: Sequence[Hyperparameters]
    ) -> "Predictor":
        """Fit each set of hyperparameter overrides and return one model holding all the fits."""
        return self._fit_with(self._learn, dataset, candidates)

    def fit_elsewhere(
        self,
        dataset: DataFrame,
        groups: Sequence[int],
        candidates: Sequence[Hyperparameters] = ({},),
        scaler: StandardizerModel | None = None,
    ) -> "Predictor":
        """Fit a leave-one-group-out model for each of ``groups``.

        If given, ``scaler`` standardizes each group's training rows with that group's statistics.
        By default the rows are replicated per group; subclasses may use a cheaper strategy.
        """
        replicated_df = replicate_for_training_folds(
            dataset, self.settings.group_col, groups
        )
        return self.fit_candidates(
            scaler.transform(replicated_df) if scaler else replicated_df, candidates
        )

    def _fit(self, dataset: DataFrame) -> "Predictor":
        return self.fit_candidates(dataset, [{}])

    def _fit_with(
        self,
        fit_fn: Callable,
        dataset: DataFrame,
        candidates: Sequence[Hyperparameters],
    ) -> "Predictor":
        candidate_settings = [
            self.with_settings(**candidate).settings for candidate in candidates
        ]
        train = self._training_set(dataset)
        model = self._copyValues(fit_fn(train, candidate_settings))
        return model._set(classes=train.classes, n_candidates=len(candidate_settings))

    @abstractmethod
    def _learn(
        self, train: TrainingSet, candidates: list[SimpleNamespace]
    ) -> "Predictor":
        """Fit every candidate on every group, sharing computation where possible."""

    def _training_set(self, dataset: DataFrame) -> TrainingSet:
        settings = self.settings
        label = col(settings.label_col)
        train_df = dataset.select(
            group_id_or_default(settings.group_col),
            col(settings.key_col).cast("bigint").alias("key"),
            (label if self.classifies else label.cast("double")).alias("label"),
            col(settings.features_col).alias("vector"),
        ).dropna()
        size_aggs = [expr("max(size(vector)) AS width"), expr("count(*) AS n")]
        if not self.classifies:
            label_aggs = [agg_fn("label") for agg_fn in (F.min, F.max, avg, stddev_pop)]
            stats = collect_bounded(
                train_df.groupBy("group").agg(*size_aggs, *label_aggs), "groups"
            )
            groups = {row.group: GroupSummary(*row[2:]) for row in sorted(stats)}
            return TrainingSet(
                train_df, groups, max((row.width for row in stats), default=0), None
            )
        stats = collect_bounded(
            train_df.groupBy("group", "label").agg(*size_aggs), "groups and classes"
        )
        classes = sorted({row.label for row in stats})
        groups = {
            group: GroupSummary(sum(row.n for row in stats if row.group == group))
            for group in sorted({row.group for row in stats})
        }
        encoded_df = train_df.withColumn("label", index_of(classes, col("label")))
        return TrainingSet(
            encoded_df, groups, max((row.width for row in stats), default=0), classes
        )


class Predictor(_ModelParams, Model):
    """A fitted model. Predicts null if a row has no features or its group had no training rows."""

    classes = Setting(None, "the sorted training classes; None in regression")
    n_candidates = Setting(1, "how many candidates were fitted")

    @property
    def n_outputs(self) -> int:
        """The number of output values per row for a single candidate."""
        return len(self.settings.classes or [None])

    def transform_candidates(self, dataset: DataFrame) -> DataFrame:
        """Return one prediction row per input row and zero-based ``candidate`` index."""
        settings = self.settings
        n_outputs = self.n_outputs
        exploded_df = self._with_outputs(dataset).withColumn(
            "candidate", expr(f"explode(sequence(0, {settings.n_candidates - 1}))")
        )
        prediction = self._decide(
            expr(f"slice({OUTPUTS_COL}, candidate * {n_outputs} + 1, {n_outputs})")
        )
        return exploded_df.select(
            *dataset.columns, "candidate", prediction.alias(settings.prediction_col)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = F.slice(OUTPUTS_COL, 1, self.n_outputs)
        new_columns = {self.settings.prediction_col: self._decide(outputs)}
        if self.settings.classes is not None:
            new_columns["probabilities"] = outputs
        return self._with_outputs(dataset).withColumns(new_columns).drop(OUTPUTS_COL)

    def _decide(self, outputs: Column) -> Column:
        """Return the regression value or the most probable class. Ties go to the lowest class."""
        classes = self.settings.classes
        if classes is None:
            return get(outputs, 0)
        return value_at_index(classes, array_position(outputs, array_max(outputs)) - 1)

    @abstractmethod
    def _with_outputs(self, dataset: DataFrame) -> DataFrame:
        """Add ``OUTPUTS_COL``, concatenating each candidate's prediction or class probabilities."""


def bootstrap_counts(
    keys: np.ndarray, seed: int, member_id: int, fraction: float | None
) -> np.ndarray:
    """Return each row's bootstrap count for one ensemble member, or ones if ``fraction`` is None.

    Counts are Poisson variates derived from a SplitMix64 hash of the row key, so each task can
    compute them independently and they are deterministic across task retries.
    """
    if fraction is None:
        return np.ones(len(keys), np.int64)
    salt = np.random.SeedSequence([seed, member_id]).generate_state(1, np.uint64)
    hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + salt
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    poisson_pmf = np.exp(-fraction) * np.cumprod(
        np.append(1, fraction / np.arange(1, 20))
    )
    return np.searchsorted(np.cumsum(poisson_pmf), hashes / 2.0**64, side="right")
