"""Preprocessing stages: label encoding, one-hot encoding, standardization and feature assembly.

Unlike the Spark ML equivalents, these drop the first category rather than the last, use the
population standard deviation, and propagate nulls instead of failing the job.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, when

from furrow.functions.scalars import value_at_index, group_id_or_default, index_of
from furrow.functions.sql_text import group_literal, quote_identifier
from furrow.ml.stage import Setting, Stage
from furrow.operators.frames import collect_bounded, distinct_values
from furrow.operators.profiling import (
    Moments,
    elementwise_moments,
    leave_one_group_out_moments,
)


class _LabelEncoderParams(Stage):
    input_col = Setting("label", "the class names")
    output_col = Setting("class_code", "their codes")


class LabelEncoder(_LabelEncoderParams, Estimator):
    """Assigns zero-based indices to a column's distinct values in sort order."""

    def _fit(self, dataset: DataFrame) -> "LabelEncoderModel":
        names = distinct_values(dataset, self.settings.input_col)
        return self._copyValues(LabelEncoderModel(names=names))


class LabelEncoderModel(_LabelEncoderParams, Model):
    """Adds a class index column. Unseen labels are encoded as null."""

    names = Setting([], "the class names, in code order")

    def decoder(self, column: str) -> "LabelDecoder":
        """Return a stage that maps the class indices in ``column`` back to class names."""
        return LabelDecoder(column=column, names=self.settings.names)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        return dataset.withColumn(
            settings.output_col, index_of(settings.names, col(settings.input_col))
        )


class LabelDecoder(Stage, Transformer):
    """Replaces class indices with class names."""

    column = Setting("prediction", "the codes")
    names = Setting([], "the class names, in code order")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        return dataset.withColumn(
            settings.column,
            value_at_index(settings.names, col(settings.column), "string"),
        )


class _IndicatorEncoderParams(Stage):
    input_cols = Setting([], "the categorical columns")
    output_col = Setting("indicators", "an array of 0 and 1")
    keep_unseen = Setting(
        False, "whether an unseen category gets zeros instead of a null array"
    )


class IndicatorEncoder(_IndicatorEncoderParams, Estimator):
    """Fits a one-hot encoding that drops each column's first category in sort order."""

    def _fit(self, dataset: DataFrame) -> "IndicatorModel":
        columns = list(self.settings.input_cols)
        strings_df = dataset.select(*(col(name).cast("string") for name in columns))
        distinct_df = (
            strings_df.unpivot([], columns, "name", "value").dropna().distinct()
        )
        pairs = sorted(collect_bounded(distinct_df, "categories"))
        categories = {
            column: [v for name, v in pairs if name == column] for column in columns
        }
        return self._copyValues(IndicatorModel(categories=categories))


class IndicatorModel(_IndicatorEncoderParams, Model):
    """Adds an array of one-hot indicators.

    By default, unseen categories produce null so they are not mistaken for the dropped category.
    """

    categories = Setting({}, "each column's sorted training values")

    def names(self) -> list[str]:
        """Return the output feature names, such as ``regiao_Sul``."""
        return [f"{column}_{value}" for column, value in self._indicated()]

    def _indicated(self) -> list[tuple[str, str]]:
        return [
            (name, v)
            for name, values in self.settings.categories.items()
            for v in values[1:]
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        all_known = lit(True)
        for name, values in self.settings.categories.items():
            all_known &= col(name).cast("string").isin(values)
        flags = [
            col(name).cast("string").eqNullSafe(value)
            for name, value in self._indicated()
        ]
        indicators = when(
            all_known | self.settings.keep_unseen, array(*flags).cast("array<int>")
        )
        return dataset.withColumn(self.settings.output_col, indicators)


class Assembler(Stage, Transformer):
    """Concatenates numeric columns, followed by indicators, into one ARRAY<DOUBLE>.

    By default, the result is null if any input is null.
    """

    input_cols = Setting([], "the numeric columns")
    indicators_col = Setting(None, "an array to append")
    output_col = Setting("features", "the feature array")
    keep_gaps = Setting(
        False, "whether a null number gives a null entry instead of a null array"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        numeric_exprs = [
            f"double({quote_identifier(name)})" for name in settings.input_cols
        ]
        is_valid = (
            "true"
            if settings.keep_gaps
            else " AND ".join(f"{expr} IS NOT NULL" for expr in numeric_exprs)
        )
        features = F.expr(f"if({is_valid}, array({', '.join(numeric_exprs)}), NULL)")
        if settings.indicators_col:
            features = concat(
                features, col(settings.indicators_col).cast("array<double>")
            )
        return dataset.withColumn(settings.output_col, features)


class _StandardizerParams(Stage):
    input_col = Setting("features", "an ARRAY<DOUBLE>")
    output_col = Setting("features", "the same as z-scores")
    leading = Setting(
        None, "how many entries to scale, leaving the rest as they are; None for all"
    )
    group_col = Setting(None, "a number from 0; each group gets statistics of its own")


class Standardizer(_StandardizerParams, Estimator):
    """Computes each feature's mean and population standard deviation.

    Constant features use a standard deviation of 1.
    """

    def fit_elsewhere(
        self, dataset: DataFrame, groups: Sequence[int]
    ) -> "StandardizerModel":
        """Fit leave-one-group-out statistics for each of ``groups`` in a single aggregation."""
        return self._of_moments(
            leave_one_group_out_moments(self._moments(dataset), groups)
        )

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        return self._of_moments(self._moments(dataset))

    def _moments(self, dataset: DataFrame) -> dict[tuple, Moments]:
        settings = self.settings
        features_df = dataset.select(
            group_id_or_default(settings.group_col), settings.input_col
        )
        return elementwise_moments(features_df, settings.input_col, ["group"])

    def _of_moments(self, moments: Mapping[tuple, Moments]) -> "StandardizerModel":
        n_scaled = self.settings.leading
        stats_by_group = defaultdict(list)
        for (group, feature_index), stats in moments.items():
            if n_scaled is not None and feature_index >= n_scaled:
                stats_by_group[group].append([0.0, 1.0])
            # Detect constant features by min == max, since sums are subject to rounding error.
            elif stats.low == stats.high:
                stats_by_group[group].append([stats.low, 1.0])
            else:
                stats_by_group[group].append(
                    [stats.mean, math.sqrt(stats.variance) or 1.0]
                )
        return self._copyValues(
            StandardizerModel(statistics=list(stats_by_group.items()))
        )


class StandardizerModel(_StandardizerParams, Model):
    """Adds z-scores. A score is null if the feature is null or had no training values."""

    statistics = Setting(
        [], "each group's number, and the mean and deviation of each entry"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        stats_sql = group_literal(
            dict(settings.statistics), "array<array<double>>", settings.group_col
        )
        z_scores_sql = f"zip_with({quote_identifier(settings.input_col)}, {stats_sql}, (x, own) -> (x - own[0]) / own[1])"
        return dataset.withColumn(settings.output_col, F.expr(z_scores_sql))
