"""Model experiments for each task: base hyperparameters, search grids and model persistence."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from furrow.ml.boosting import BoostedTrees
from furrow.ml.forest import ForestRegressor
from furrow.ml.knn import NearestNeighbours
from furrow.ml.learner import Learner, Predictor
from furrow.ml.naive_bayes import GaussianNaiveBayes
from furrow.ml.networks import BaggedNetworks, NetworkClassifier, NetworkRegressor
from furrow.ml.stage import load_model, save_model
from furrow.plans.datasets import CLASSIFICATION, REGRESSION, TaskDataset
from furrow.plans.harvests import YIELD
from furrow.sources.outputs import Outputs

BASE, TUNED = "base", "tuned"
TUNING_FOLDS = 5


@dataclass(frozen=True)
class Experiment:
    """A learner with its base hyperparameters and the grid to search during tuning."""

    task: str
    name: str
    learner: Learner
    options: Mapping[str, Sequence[Any]]

    def path(self, outputs: Outputs, variant: str) -> str:
        """Return the output path of the base or tuned model."""
        return outputs.model(
            f"{self.task}/{self.name}{'' if variant == TUNED else '_base'}"
        )

    def save(
        self, outputs: Outputs, variant: str, dataset: TaskDataset, model: Predictor
    ) -> None:
        """Save an end-to-end pipeline that predicts a yield or band name from feature rows."""
        decoder_stages = (
            [dataset.classes.decoder("prediction")] if self.learner.classifies else []
        )
        save_model(
            outputs.spark,
            self.path(outputs, variant),
            dataset.encoder,
            model,
            *decoder_stages,
        )
        outputs.stamp(self.path(outputs, variant), dataset.origin)

    def load(
        self, outputs: Outputs, variant: str, dataset: TaskDataset
    ) -> Predictor | None:
        """Load the saved predictor stage, or return None if it was not fitted on this dataset."""
        if outputs.origin_of(self.path(outputs, variant)) != dataset.origin:
            return None
        stages = load_model(outputs.spark, self.path(outputs, variant)).stages
        return next(stage for stage in stages if isinstance(stage, Predictor))

    def fit_base(
        self, outputs: Outputs, dataset: TaskDataset, **settings: Any
    ) -> Predictor:
        """Fit and save the base model."""
        model = self.learner.for_one_use().with_settings(**settings).fit(dataset.train)
        self.save(outputs, BASE, dataset, model)
        return model


_BAND_CLASSIFIER_PARAMS = {"features_col": "scaled_features", "label_col": "class_code"}

# Each grid lists its parameters from slowest- to fastest-varying; ties go to the first candidate.
KNN_PARAM_GRID = {
    "metric": ["euclidean", "manhattan"],
    "k": [3, 5, 7, 11, 15],
    "weights": ["uniform", "distance"],
}
YIELD_NETWORK = Experiment(
    REGRESSION,
    "mlp",
    NetworkRegressor(features_col="scaled_features", label_col=YIELD),
    {
        "alpha": [0.0001, 0.001],
        "layers": [(50, 50), (100,)],
        "learning_rate": [0.001, 0.01],
    },
)
FOREST = Experiment(
    REGRESSION,
    "forest",
    ForestRegressor(label_col=YIELD),
    {"max_depth": [10, 20, None], "min_split": [2, 5], "trees": [100, 200]},
)
# Variant for jobs that use the forest only once and do not need to retain all its trees.
SINGLE_USE_FOREST = FOREST.learner.for_one_use()
BOOSTED = Experiment(
    REGRESSION,
    "boosted",
    BoostedTrees(label_col=YIELD),
    {"learning_rate": [0.05, 0.1, 0.2], "max_depth": [4, 6, 8], "trees": [100, 200]},
)
NAIVE_BAYES = Experiment(
    CLASSIFICATION,
    "naive_bayes",
    GaussianNaiveBayes(**_BAND_CLASSIFIER_PARAMS),
    {"smoothing": [1e-9, 1e-8, 1e-7, 1e-6]},
)
# Use the class code as the key so ties between equidistant neighbours go to the lower class.
KNN = Experiment(
    CLASSIFICATION,
    "knn",
    NearestNeighbours(**_BAND_CLASSIFIER_PARAMS, key_col="class_code"),
    KNN_PARAM_GRID,
)
BAND_NETWORK = Experiment(
    CLASSIFICATION,
    "mlp",
    NetworkClassifier(**_BAND_CLASSIFIER_PARAMS),
    {
        "alpha": [0.0001, 0.001],
        "layers": [(50,), (50, 50), (100,)],
        "learning_rate": [0.001, 0.01],
    },
)
BAGGED_NETWORKS = Experiment(
    CLASSIFICATION,
    "bagged_mlp",
    BaggedNetworks(**_BAND_CLASSIFIER_PARAMS, layers=(50,), max_passes=1000),
    {"feature_share": [0.8, 1.0], "row_share": [0.7, 0.9, 1.0], "members": [5, 10]},
)
EXPERIMENTS = {
    REGRESSION: (YIELD_NETWORK, FOREST, BOOSTED),
    CLASSIFICATION: (NAIVE_BAYES, KNN, BAND_NETWORK, BAGGED_NETWORKS),
}
