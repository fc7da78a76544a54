"""CLI entry point for this package's jobs: ``python -m tillroll.llm JOB --input-dir ...``."""

import sys

from tillroll import catalog, cli

sys.exit(cli.main(jobs=catalog.jobs_of("llm")))
