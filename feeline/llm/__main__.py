"""Command-line interface for corpus jobs: ``python -m feeline.llm JOB INPUT_DIR [options]``."""

from feeline.cli import discover_jobs, main
from feeline.llm import jobs

JOBS = discover_jobs(jobs)

if __name__ == "__main__":
    main(jobs=JOBS)
