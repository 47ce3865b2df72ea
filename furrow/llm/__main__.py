"""CLI entry point for the corpus jobs: ``python -m furrow.llm JOB --data FOLDER``."""

from furrow.cli import main
from furrow.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
