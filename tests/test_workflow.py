"""End-to-end tests for the workflow, resuming after interruption, and the CLI."""

import json

import pytest

from furrow import cli
from furrow.sources import files
from furrow.sources.scratch import materialize


def test_cli_runs_job_and_saves_result(spark, small_dir, tmp_path, capsys):
    cli.main(["vote_ensemble_report", "--data", small_dir, "--output", str(tmp_path)])
    assert "ensemble" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/results/vote_ensemble_report").count() == 4
