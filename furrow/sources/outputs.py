"""Directory layout for job outputs."""

import hashlib
import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from furrow.sources import files
from furrow.sources.scratch import new_folder

log = logging.getLogger(__name__)


class StaleOutputError(RuntimeError):
    """Raised when artifacts in the output directory were built from different inputs."""


def digest(*values: Any) -> str:
    """Return a short, deterministic hash of JSON-serializable values."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Outputs:
    """Output paths under a root directory. Jobs that share a root reuse each other's output."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Outputs":
        """Use ``output_dir`` as the root, defaulting to a new directory on shared storage."""
        root = str(output_dir).rstrip("/") if output_dir else new_folder(spark, "run")
        log.info("Output folder: %s", root)
        return cls(spark, root)

    def data(self, name: str) -> str:
        """Return the path of a table for downstream jobs or users."""
        return f"{self.root}/data/{name}"

    def model(self, name: str) -> str:
        """Return the path of a fitted model or encoder."""
        return f"{self.root}/models/{name}"

    def result(self, name: str) -> str:
        """Return the path for scores, predictions or a report."""
        return f"{self.root}/results/{name}"

    def chart(self, name: str) -> str:
        """Return the path of a chart's source table."""
        return f"{self.root}/charts/{name}"

    def progress(self, name: str) -> str:
        """Return the checkpoint path used to resume a stopped job."""
        return f"{self.root}/progress/{name}"

    def stamp(self, folder: str, origin: str) -> None:
        """Tag a newly written directory with an identifier of the input it was built from."""
        files.write_json(self.spark, f"{folder}/_origin", origin)

    def origin_of(self, folder: str) -> str | None:
        """Return the tag set by ``stamp``, or None if the directory is incomplete or untagged."""
        path = f"{folder}/_origin"
        has_origin = files.is_complete(self.spark, folder) and files.exists(
            self.spark, path
        )
        return files.read_json(self.spark, path) if has_origin else None

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's summary metrics and save them as JSON in the results directory."""
        for metric, value in metrics.items():
            log.info("%s: %s = %s", name, metric, value)
        files.write_json(self.spark, self.result(f"{name}.json"), metrics)

    def read_report(self, name: str) -> dict[str, Any]:
        """Read the metrics saved by ``report``."""
        return files.read_json(self.spark, self.result(f"{name}.json"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
