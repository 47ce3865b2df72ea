"""Parquet tables with atomic updates.

An update writes its data to a new directory, then commits a small, versioned manifest that points
to it. Readers see the previous snapshot until the commit. A store supports one writer at a time.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from furrow.operators.frames import distinct_values, latest_per_key, create_local_df
from furrow.sources import files


class TableLayout(NamedTuple):
    """A table's schema and optional partition column (a year or date)."""

    schema: StructType | str
    partition_by: str | None = None


class SnapshotStore:
    """A set of named tables under one directory that are committed together atomically."""

    def __init__(self, spark: SparkSession, folder: str, **layouts: TableLayout):
        self._spark = spark
        self._folder = folder
        self._layouts = layouts
        self._written_here: set[str] = set()

    def notes(self) -> dict[str, Any]:
        """Return the accumulated commit metadata, such as which deliveries have been applied."""
        return self._manifest()["notes"]

    def read(self, name: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table's current snapshot, optionally limited to the given partitions."""
        paths = self._manifest()["tables"].get(name, {})
        selected = (
            paths.keys() if partitions is None else paths.keys() & map(str, partitions)
        )
        schema = self._layouts[name].schema
        if not selected:
            return create_local_df(self._spark, [], schema)
        folders = [
            f"{self._folder}/{paths[partition]}" for partition in sorted(selected)
        ]
        return self._spark.read.schema(schema).parquet(*folders)

    def commit(
        self,
        notes: Mapping[str, Any] | None = None,
        drop_partitions: Iterable[Any] = (),
        **tables: DataFrame,
    ) -> None:
        """Atomically overwrite the given tables.

        Partitions with no incoming rows are preserved unless listed in ``drop_partitions``.
        """
        previous = self._manifest()
        dropped = set(map(str, drop_partitions))
        current = dict(previous["tables"])
        for name, df in tables.items():
            retained = {
                p: path for p, path in current.get(name, {}).items() if p not in dropped
            }
            current[name] = retained | self._write(name, df)
        manifest = {"tables": current, "notes": {**previous["notes"], **(notes or {})}}
        files.write_json(
            self._spark, self._manifest_path(self._version() + 1), manifest
        )
        self._drop_superseded(manifest, previous)

    def upsert(
        self,
        name: str,
        updates: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        notes: Mapping[str, Any] | None = None,
    ) -> list | None:
        """Merge ``updates``, keeping the row with the greatest ``order_by`` values for each key.

        Upserts are therefore idempotent and order-independent. Only the affected partitions are
        rewritten. Return their values, or None if the table is unpartitioned.
        """
        partition_col = self._layouts[name].partition_by
        partitions = distinct_values(updates, partition_col) if partition_col else None
        combined = self.read(name, partitions).unionByName(
            updates.select(*keys, *order_by)
        )
        self.commit(notes, **{name: latest_per_key(combined, keys, order_by)})
        return partitions

    def _version(self) -> int:
        names = files.list_names(self._spark, f"{self._folder}/manifests")
        return max(
            (int(name.split(".")[0]) for name in names if name.endswith(".json")),
            default=0,
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self._folder}/manifests/{version}.json"

    def _manifest(self) -> dict[str, Any]:
        if version := self._version():
            return files.read_json(self._spark, self._manifest_path(version))
        return {"tables": {}, "notes": {}}

    def _write(self, name: str, df: DataFrame) -> dict[str, str]:
        version_dir = f"{name}/{uuid.uuid4().hex}"
        path = f"{self._folder}/{version_dir}"
        partition_col = self._layouts[name].partition_by
        if partition_col is None:
            df.write.parquet(path)
            written_paths = {"all": version_dir}
        else:
            df.withColumn("part", col(partition_col)).write.partitionBy("part").parquet(
                path
            )
            parts = [
                n for n in files.list_names(self._spark, path) if n.startswith("part=")
            ]
            written_paths = {
                part.removeprefix("part="): f"{version_dir}/{part}" for part in parts
            }
        self._written_here.update(written_paths.values())
        return written_paths

    def _drop_superseded(self, *manifests: dict[str, Any]) -> None:
        """Delete directories written by this instance that none of ``manifests`` references."""
        tables = [
            table for manifest in manifests for table in manifest["tables"].values()
        ]
        referenced = {folder for table in tables for folder in table.values()}
        for folder in self._written_here - referenced:
            file_system, path = files.resolve(self._spark, f"{self._folder}/{folder}")
            file_system.delete(path, True)
        self._written_here &= referenced
