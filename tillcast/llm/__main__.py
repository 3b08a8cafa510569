"""Command-line entry point: ``python -m tillcast.llm <job> --data <folder>``."""

import sys

from tillcast import llm
from tillcast.cli import discover_jobs, run_job
from tillcast.llm import jobs

if __name__ == "__main__":
    sys.exit(run_job(discover_jobs([jobs]), llm))
