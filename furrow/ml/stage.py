"""Keyword configuration and persistence shared by all pipeline stages."""

from collections.abc import Mapping
from types import SimpleNamespace
from typing import Any, Self

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from furrow.sources import files
from furrow.sources.scratch import write_parquet


class Setting(Param):
    """A Spark ML parameter with a default, named after the attribute that it is assigned to."""

    def __init__(self, default: Any, doc: str):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """Base class for pipeline stages configured with keyword arguments.

    Settings must be JSON-serializable. A fitted stage may also hold ``arrays`` for state whose size
    is bounded by its settings, and a ``table`` for state that grows with the training data.
    """

    def __init__(self, **settings: Any):
        super().__init__()
        self.arrays: Mapping[str, np.ndarray] = {}
        self.table: DataFrame | None = None
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """The current settings as plain attributes."""
        return SimpleNamespace(
            **{p.name: value for p, value in self.extractParamMap().items()}
        )

    def with_settings(self, **settings: Any) -> Self:
        """Return a copy with the given settings overridden."""
        return self.copy()._set(**settings)

    def holding(
        self,
        arrays: Mapping[str, np.ndarray] | None = None,
        table: DataFrame | None = None,
    ) -> Self:
        """Attach fitted state that is stored outside the JSON metadata."""
        self.arrays, self.table = arrays or {}, table
        return self

    def save_table(self, path: str) -> None:
        """Write ``table``, if set, to a new directory as Parquet."""
        if self.table is not None:
            write_parquet(self.table, path)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self.stage
        if stage.arrays:
            files.write_arrays(self.sparkSession, f"{path}/arrays.npz", stage.arrays)
        stage.save_table(f"{path}/table")
        class_name = f"{type(stage).__module__}.{type(stage).__name__}"
        metadata = {
            "class": class_name,
            "uid": stage.uid,
            "paramMap": vars(stage.settings),
        }
        files.write_json(self.sparkSession, f"{path}/metadata", metadata)


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        arrays_path = f"{path}/arrays.npz"
        table_path = f"{path}/table"
        metadata = files.read_json(spark, f"{path}/metadata")
        stage = self.kind(**metadata["paramMap"])._resetUid(metadata["uid"])
        return stage.holding(
            (
                files.read_arrays(spark, arrays_path)
                if files.exists(spark, arrays_path)
                else None
            ),
            spark.read.parquet(table_path) if files.exists(spark, table_path) else None,
        )


def save_model(spark: SparkSession, path: str, *stages: Transformer) -> None:
    """Overwrite ``path`` with one ``PipelineModel`` of the stages, flattening nested pipelines."""
    flat_stages = [
        child for stage in stages for child in getattr(stage, "stages", [stage])
    ]
    PipelineModel(flat_stages).write().session(spark).overwrite().save(path)
    files.mark_complete(spark, path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a pipeline saved by ``save_model``."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"No finished model at {path}.")
    return PipelineModel.read().session(spark).load(path)
