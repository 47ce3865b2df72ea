"""CLI that runs a job by name, reading source tables and writing to an output directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import JOBS, STORED_INPUT_STAGES
from furrow.session import build_session
from furrow.sources.outputs import Outputs, StaleOutputError, write_table


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="furrow",
        description="Run a job and show the start of its result.",
        epilog="jobs:\n" + "\n".join(job_help).replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", help="the source tables; a later stage needs only --output"
    )
    parser.add_argument(
        "--output", help="where to keep the whole result and all the job stores"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many to show"
    )
    return parser


def _run_job(spark: SparkSession, job: Callable, args: argparse.Namespace) -> DataFrame:
    if args.data is None:
        return STORED_INPUT_STAGES[args.job](Outputs.at(spark, args.output))
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    return job(
        spark, args.data, **({"output_dir": args.output} if accepts_output_dir else {})
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the requested job."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.data is None and not (args.output and args.job in STORED_INPUT_STAGES):
        parser.error(f"{args.job} needs --data")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = _run_job(spark, jobs[args.job], args)
    except (FileNotFoundError, StaleOutputError) as exc:
        raise SystemExit(str(exc)) from exc
    if args.output:
        result = write_table(result, Outputs(spark, args.output).result(args.job))
    result.show(args.show)
