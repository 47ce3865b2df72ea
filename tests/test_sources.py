"""Tests for source readers, CSV round trips and atomic table commits."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from furrow.operators.frames import create_local_df
from furrow.plans.geography import municipality_locations
from furrow.sources import files, scratch, tables
from furrow.sources.snapshots import TableLayout, SnapshotStore
from furrow.sources.text_formats import read_csv, write_csv
from tests.support import assert_same_rows, collect_sorted_rows, write_source


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_cultura"):
        tables.CROPS.read(spark, str(tmp_path))


def test_missing_column_error_includes_column_name(spark, tmp_path):
    spark.range(1).toDF("id_cultura").write.parquet(f"{tmp_path}/dim_cultura.parquet")
    with pytest.raises(ValueError, match="nome_padronizado"):
        tables.CROPS.read(spark, str(tmp_path))


def test_coordinates_load_from_csv_and_join_on_exact_code(spark, tmp_path):
    codes = ["1234567", " 1234567", "1234567.0", None, "7654321"]
    write_source(tmp_path, tables.MUNICIPALITIES, enumerate(codes))
    (tmp_path / "municipios_coords.csv").write_text(
        'longitude,nome,codigo_ibge,latitude\n-47.5,"a, b",1234567,-15.25\nNaN,c,7654321,\n'
    )
    locations_df = municipality_locations(spark, str(tmp_path))
    assert_same_rows(
        locations_df.select("id_municipio", "latitude", "longitude"),
        [
            (0, -15.25, -47.5),
            *((municipality_id, None, None) for municipality_id in range(1, 5)),
        ],
    )


def test_csv_round_trip_preserves_special_characters_and_double_precision(
    spark, tmp_path
):
    # Synthetic strings that tend to break CSV readers.
    texts = [
        " a ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\ry",
    ]
    texts += ["\n", " ", "NA", "null", "#note", "é", "e\u0301", "text", "z" * 30_000]
    texts += ['"\0"', "\U0001f33d", "\ufeffa"]
    rows = [(text, 0.1 + 0.2 * index) for index, text in enumerate(texts)]
    blank_rows = [("", 1e-310), (None, float("nan"))]
    df = create_local_df(spark, rows + blank_rows, "text string, x double")
    path = f"{tmp_path}/csv"
    for _ in range(2):
        write_csv(df.repartition(3), path)
    expected = collect_sorted_rows(rows + [(None, 1e-310), (None, None)])
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == expected
    assert read_csv(spark, path).dtypes == df.dtypes

    stdlib_texts = []
    for part_path in Path(path).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            stdlib_texts += [record["text"] for record in csv.DictReader(csv_file)]
    assert sorted(stdlib_texts) == sorted([*texts, "", ""])


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    write_csv(spark.range(3), f"{tmp_path}/csv")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, f"{tmp_path}/csv", "other bigint").collect()


def test_write_json_overwrites_without_leaving_temp_files(spark, tmp_path):
    path = f"{tmp_path}/deep/note.json"
    files.write_json(spark, path, {"band": "Médio"})
    files.write_json(spark, path, ["é"])
    assert files.read_json(spark, path) == ["é"]
    assert files.list_names(spark, f"{tmp_path}/deep") == ["note.json"]


def test_scratch_tables_are_written_to_shared_directory(spark):
    table = scratch.ScratchTable(spark.range(5))
    [path, *_] = table.rows.inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in path
    assert table.rows.count() == 5
    table.drop()
    assert not files.exists(spark, path)


SCHEMA = "key int, year int, version int, value string"


def open_store(spark, store_dir):
    return SnapshotStore(
        spark, str(store_dir), rows=TableLayout(SCHEMA, partition_by="year")
    )


def upsert(store, df):
    return store.upsert("rows", df, ["key", "year"], ["version", "value"])


def test_upsert_keeps_latest_version_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    store = open_store(spark, tmp_path)
    assert store.read("rows").isEmpty()
    upsert(
        store, create_local_df(spark, [(1, 2020, 5, "a"), (1, 2021, 5, "b")], SCHEMA)
    )
    unaffected_files = store.read("rows", [2020]).inputFiles()
    updates = [(1, 2021, 4, "older"), (2, 2021, 1, None), (2, 2021, 1, "c")]
    for _ in range(3):
        assert upsert(store, create_local_df(spark, updates, SCHEMA)) == [2021]
    assert store.read("rows", [2020]).inputFiles() == unaffected_files
    assert collect_sorted_rows(store.read("rows")) == [
        (1, 2020, 5, "a"),
        (1, 2021, 5, "b"),
        (2, 2021, 1, "c"),
    ]


def test_store_expires_only_snapshots_written_by_same_instance(spark, tmp_path):
    def commit_snapshot(store):
        store.commit(rows=create_local_df(spark, [(1, 2020, 1, "a")], SCHEMA))
        return store.read("rows").inputFiles()[0]

    existing_path = commit_snapshot(open_store(spark, tmp_path))
    store = open_store(spark, tmp_path)
    snapshot_paths = [existing_path, *(commit_snapshot(store) for _ in range(3))]
    assert [files.exists(spark, path) for path in snapshot_paths] == [
        True,
        False,
        True,
        True,
    ]


def test_failed_commit_preserves_previous_snapshot(spark, tmp_path):
    store = open_store(spark, tmp_path)
    store.commit({"step": 1}, rows=create_local_df(spark, [(1, 2020, 1, "a")], SCHEMA))
    failing_df = store.read("rows").withColumn(
        "value", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit({"step": 2}, rows=failing_df)
    reopened_store = open_store(spark, tmp_path)
    assert reopened_store.notes() == {"step": 1}
    assert collect_sorted_rows(reopened_store.read("rows")) == [(1, 2020, 1, "a")]
