"""Entry point for the corpus jobs: ``python -m tillwise.llm JOB --data-dir FOLDER``."""

from tillwise.cli import main
from tillwise.llm.jobs import JOBS_BY_SUBJECT

if __name__ == "__main__":
    main(subjects=JOBS_BY_SUBJECT)
