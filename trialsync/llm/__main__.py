"""CLI entry point for the corpus jobs: ``python -m trialsync.llm JOB [options]``."""

from trialsync.cli import main
from trialsync.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
