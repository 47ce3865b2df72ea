"""Read and write small control files on any Hadoop file system (local, HDFS or object store)."""

import io
import json
import uuid
from collections.abc import Mapping
from typing import Any

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{directory}/_SUCCESS")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Add a ``_SUCCESS`` marker to a directory that was written in several steps."""
    write_bytes(spark, f"{directory}/_SUCCESS", b"")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Overwrite a small file by renaming a temporary file, so readers never see a partial write."""
    file_system, target_path = resolve(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
        file_system, temp_path, target_path, options
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Overwrite a file with a single-line JSON document."""
    write_bytes(spark, path, json.dumps(document, ensure_ascii=False).encode())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the named arrays written by ``write_arrays``."""
    return dict(np.load(io.BytesIO(read_bytes(spark, path))))


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Overwrite a file with named arrays in NumPy's ``npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())
