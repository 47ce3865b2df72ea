"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from furrow.session import is_local
from furrow.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Stored as a Spark local property so that child threads inherit the scope.
SCOPE_PROPERTY = "furrow.scratch.scope"

# Parquet I/O batches thousands of rows, which is too many when each row holds a packed block.
PACKED_ROW_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/furrow/{label}-{uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    compression: str | None = None,
    mode: str | None = None,
) -> None:
    """Write ``df`` as Parquet, using small row groups if it has a BINARY column.

    By default, ``folder`` must not already exist.
    """
    has_binary_column = any(dtype == "binary" for _, dtype in df.dtypes)
    writer = df.write.options(**(PACKED_ROW_OPTIONS if has_binary_column else {}))
    writer.parquet(folder, mode, partitionBy=partition_by, compression=compression)


class ScratchTable:
    """A DataFrame materialized to a new temporary directory.

    It is deleted when the enclosing ``scratch_scope`` ends or, without one, on application exit.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        compression: str | None = None,
    ):
        spark = df.sparkSession
        scope = spark.sparkContext.getLocalProperty(SCOPE_PROPERTY)
        folder = (
            f"{scope}/{uuid.uuid4().hex}" if scope else new_folder(spark, "scratch")
        )
        write_parquet(df, folder, partition_by, compression)
        self._file_system, self._path = files.resolve(spark, folder)
        self._file_system.deleteOnExit(self._path)
        self.rows = spark.read.schema(df.schema).parquet(folder)

    def replaced_by(self, df: DataFrame) -> "ScratchTable":
        """Materialize ``df`` as a new table, then drop this one, which ``df`` may depend on."""
        replacement = ScratchTable(df)
        self.drop()
        return replacement

    def drop(self) -> None:
        """Delete the table's files immediately. ``rows`` cannot be read afterwards."""
        self._file_system.delete(self._path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Drop this scope's scratch tables on exit. Results must be persisted elsewhere."""
    sc = spark.sparkContext
    folder = new_folder(spark, "scratch")
    outer_scope = sc.getLocalProperty(SCOPE_PROPERTY)
    sc.setLocalProperty(SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(SCOPE_PROPERTY, outer_scope)
        file_system, path = files.resolve(spark, folder)
        file_system.delete(path, True)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike an RDD checkpoint, a Parquet table allows column pruning downstream and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    return ScratchTable(df, partition_by).rows


def with_stable_ids(df: DataFrame, output: str) -> DataFrame:
    """Add unique row IDs and materialize them so that task retries cannot change them."""
    return materialize(df.withColumn(output, monotonically_increasing_id()))
