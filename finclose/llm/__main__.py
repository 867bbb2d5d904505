"""The command line of the corpus jobs: ``python -m finclose.llm JOB INPUT_DIR [options]``."""

from finclose import cli
from finclose.catalogue import get_module_jobs
from finclose.llm import queries

if __name__ == "__main__":
    cli.main(jobs=get_module_jobs(queries))
