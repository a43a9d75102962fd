"""Command-line entry point for the corpus jobs: ``python -m tallybook.llm JOB DATA_DIR [options]``."""

from tallybook.catalog import discover_jobs
from tallybook.cli import main
from tallybook.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
