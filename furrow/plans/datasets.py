"""Build train and test datasets from the feature table: bin the target, split, encode and scale."""

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from furrow.functions.scalars import stratum_key
from furrow.ml.encoding import (
    Assembler,
    IndicatorEncoder,
    LabelEncoder,
    LabelEncoderModel,
    Standardizer,
)
from furrow.ml.stage import Stage, load_model, save_model
from furrow.operators.frames import (
    collect_bounded,
    fingerprint,
    materialize_summary,
    union_all,
)
from furrow.operators.splits import TEST, TRAIN, stratified_split, with_row_ids
from furrow.plans.bands import BAND, compute_band_thresholds, with_band
from furrow.plans.features import (
    FEATURE_CSV,
    compute_features,
    ensure_feature_csv,
    compute_feature_fingerprint,
    read_feature_csv,
)
from furrow.plans.harvests import HARVEST_KEY, YIELD
from furrow.session import map_concurrently, run_concurrently
from furrow.sources import files
from furrow.sources.outputs import Outputs, StaleOutputError, write_table

# Numeric model inputs, in order. Excludes IDs, humidity (never populated), and harvested area,
# production quantity and production value, which would leak the target.
NUMERIC_FEATURES = [
    "area_plantada_ha",
    "latitude",
    "longitude",
    "precipitacao_anual_mm",
    "temp_max_media",
    "temp_min_media",
    "temp_media_anual",
    "risco_zarc_medio",
    "ndvi_max_safra",
    "ndvi_mean_safra",
    "qtd_fertilizantes_mun",
    "qtd_fertilizantes_uf",
    "preco_medio_ano_anterior",
    "amplitude_termica_media",
]
CATEGORIES = ["cultura", "regiao"]
MODEL_COLUMNS = [*HARVEST_KEY, YIELD, *NUMERIC_FEATURES, *CATEGORIES]

REGRESSION = "regression"
CLASSIFICATION = "classification"
STRATA = {REGRESSION: ["cultura"], CLASSIFICATION: ["cultura", BAND]}
DATASET_COLUMNS = [
    *HARVEST_KEY,
    YIELD,
    BAND,
    "class_code",
    "split",
    "features",
    "scaled_features",
]
SETS, CLASS_NAMES = "model_sets", "class_names"


@dataclass(frozen=True)
class TaskDataset:
    """A task's encoded rows, including ``split`` and ``row_id``, and its fitted encoders.

    ``origin`` is the fingerprint of the input data; see ``compute_feature_fingerprint``.
    """

    task: str
    rows: DataFrame
    encoder: PipelineModel
    classes: LabelEncoderModel | None = None
    origin: str | None = None

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return self.rows.filter(col("split") == TEST)

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in feature array order."""
        return [*NUMERIC_FEATURES, *self.encoder.stages[0].names()]


def has_missing_feature() -> Column:
    """Return a predicate that is true when any numeric feature is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in NUMERIC_FEATURES))


def select_complete_rows(features_df: DataFrame) -> DataFrame:
    """Drop rows with a missing numeric feature and select the model columns."""
    return features_df.dropna(subset=NUMERIC_FEATURES).select(*MODEL_COLUMNS)


def encoding_stages(
    categorical_cols: list[str] = CATEGORIES, keep_unseen: bool = False
) -> list[Stage]:
    """Return the stages that build ``features``: unscaled numeric inputs, then indicators."""
    return [
        IndicatorEncoder(input_cols=categorical_cols, keep_unseen=keep_unseen),
        Assembler(input_cols=NUMERIC_FEATURES, indicators_col="indicators"),
    ]


def scaling_stage() -> Standardizer:
    """Return the stage that builds ``scaled_features``: numeric z-scores, then indicators."""
    return Standardizer(output_col="scaled_features", leading=len(NUMERIC_FEATURES))


def validate_categories(encoder: PipelineModel, df: DataFrame) -> None:
    """Raise ``ValueError`` if any row has a category that was not seen in training."""
    encoded_df = encoder.stages[0].transform(df.select(*CATEGORIES))
    if unseen_row := encoded_df.filter("indicators IS NULL").first():
        raise ValueError(
            f"A test row has a category unseen in training: {unseen_row[:-1]}."
        )


def split_rows(df: DataFrame, task: str) -> DataFrame:
    """Assign a stratified 80/20 train/test split. Classification requires the band column."""
    strata_df = (
        with_row_ids(df).withColumn("stratum", stratum_key(STRATA[task])).drop(BAND)
    )
    return stratified_split(strata_df, "stratum", min_stratum_rows=2)


def split_and_encode(df: DataFrame, task: str) -> TaskDataset:
    """Split complete rows and encode them with a pipeline fitted on the training split only."""
    split_df = split_rows(df, task)
    pipeline = Pipeline(stages=[*encoding_stages(), scaling_stage()])
    encoder, categories_df = run_concurrently(
        df.sparkSession,
        lambda: pipeline.fit(split_df.filter(col("split") == TRAIN)),
        lambda: materialize_summary(split_df.select(*CATEGORIES).distinct()),
    )
    validate_categories(encoder, categories_df)
    return TaskDataset(task, encoder.transform(split_df), encoder)


def _add_labels(
    dataset: TaskDataset, thresholds_df: DataFrame, label_encoder: LabelEncoderModel
) -> TaskDataset:
    labelled_df = label_encoder.transform(
        with_band(dataset.rows, thresholds_df, "cultura")
    )
    return TaskDataset(
        dataset.task,
        labelled_df.select(*DATASET_COLUMNS, "row_id"),
        dataset.encoder,
        label_encoder,
    )


def _prepare_datasets(
    df: DataFrame, tasks: list[str]
) -> tuple[DataFrame, list[TaskDataset]]:
    """Compute the band thresholds and one dataset per task from complete rows."""
    df = with_row_ids(df)
    thresholds_df = compute_band_thresholds(df, "cultura")
    banded_df = with_band(df, thresholds_df, "cultura")
    label_encoder, unlabelled_datasets = run_concurrently(
        df.sparkSession,
        lambda: LabelEncoder(input_col=BAND).fit(banded_df),
        lambda: map_concurrently(
            df.sparkSession, lambda task: split_and_encode(banded_df, task), tasks
        ),
    )
    return thresholds_df, [
        _add_labels(dataset, thresholds_df, label_encoder)
        for dataset in unlabelled_datasets
    ]


def read_task_dataset(outputs: Outputs, task: str) -> TaskDataset:
    """Read a task's dataset saved by ``prepare_stage``, raising if it is missing or stale."""
    spark = outputs.spark
    input_fingerprint = outputs.origin_of(outputs.data(SETS))
    if input_fingerprint is None:
        raise FileNotFoundError(
            f"No sets at {outputs.data(SETS)}. Run prepare_datasets first."
        )
    if outputs.origin_of(outputs.data(FEATURE_CSV)) not in (None, input_fingerprint):
        raise StaleOutputError(
            "The sets are of an earlier feature table. Run prepare_datasets again."
        )
    df, encoder, label_encoder = run_concurrently(
        spark,
        lambda: spark.read.parquet(outputs.data(f"{SETS}/task={task}")),
        lambda: load_model(spark, outputs.model(f"{task}/encoder")),
        lambda: load_model(spark, outputs.model(CLASS_NAMES)).stages[0],
    )
    return TaskDataset(task, df, encoder, label_encoder, input_fingerprint)


def ensure_datasets(outputs: Outputs, data_dir: str) -> None:
    """Prepare the datasets if they are missing or out of date with the sources."""
    if ensure_feature_csv(outputs, data_dir) != outputs.origin_of(outputs.data(SETS)):
        prepare_stage(outputs)


def load_or_prepare_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None, task: str
) -> tuple[Outputs, TaskDataset]:
    """Return the output location and the task's dataset for the sources in ``data_dir``.

    Reuse any feature table or datasets in the output directory, rebuilding them first if the
    sources have changed. If neither exists, compute the same dataset without saving it.
    """
    outputs = Outputs.at(spark, output_dir)
    if any(files.exists(spark, outputs.data(name)) for name in (FEATURE_CSV, SETS)):
        ensure_datasets(outputs, data_dir)
        return outputs, read_task_dataset(outputs, task)
    input_fingerprint = compute_feature_fingerprint(spark, data_dir)
    complete_df = select_complete_rows(compute_features(spark, data_dir, MODEL_COLUMNS))
    dataset = (
        split_and_encode(complete_df, task)
        if task == REGRESSION
        else _prepare_datasets(complete_df, [task])[1][0]
    )
    return outputs, replace(dataset, origin=input_fingerprint)


def prepare_stage(outputs: Outputs) -> DataFrame:
    """Save both tasks' datasets and encoders for the saved feature table; return the datasets."""
    features_df = read_feature_csv(outputs).select(*MODEL_COLUMNS)
    incomplete_df = features_df.filter(has_missing_feature())
    (thresholds_df, datasets), n_incomplete = run_concurrently(
        outputs.spark,
        lambda: _prepare_datasets(select_complete_rows(features_df), list(STRATA)),
        lambda: write_table(
            incomplete_df, outputs.data("model_sets_set_aside")
        ).count(),
    )
    saved_df = _save_datasets(outputs, datasets)
    split_sizes = {task: Counter() for task in STRATA}
    class_counts = Counter()
    counts_df = saved_df.groupBy("task", "split", BAND).count()
    for task, split, band, n in collect_bounded(counts_df, "classes"):
        split_sizes[task][split] += n
        class_counts[band] += n if task == CLASSIFICATION else 0
    outputs.report(
        SETS,
        rows_lacking_a_feature=n_incomplete,
        band_cuts={
            crop: thresholds
            for crop, *thresholds in collect_bounded(thresholds_df.drop("n"), "crops")
        },
        class_counts=class_counts,
        set_sizes=split_sizes,
    )
    input_fingerprint = outputs.origin_of(outputs.data(FEATURE_CSV)) or fingerprint(
        features_df
    )
    outputs.stamp(outputs.data(SETS), input_fingerprint)
    return saved_df.select("task", *DATASET_COLUMNS)


def _save_datasets(outputs: Outputs, datasets: list[TaskDataset]) -> DataFrame:
    """Write the datasets, marking them complete only after their encoders are also saved."""
    spark, path = outputs.spark, outputs.data(SETS)
    combined_df = union_all(
        dataset.rows.withColumn("task", lit(dataset.task)) for dataset in datasets
    )
    writer = combined_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", ["task", "split"]
    )
    for dataset in datasets:
        save_model(spark, outputs.model(f"{dataset.task}/encoder"), dataset.encoder)
    save_model(spark, outputs.model(CLASS_NAMES), datasets[0].classes)
    files.mark_complete(spark, path)
    return spark.read.schema(combined_df.schema).parquet(path)


def prepare_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save train and test datasets for yield regression and yield band classification.

    The feature table is built first if it is missing or stale.
    """
    outputs = Outputs.at(spark, output_dir)
    ensure_feature_csv(outputs, data_dir)
    return prepare_stage(outputs)
