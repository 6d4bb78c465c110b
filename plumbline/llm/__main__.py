"""CLI entry point for the corpus jobs: `python -m plumbline.llm <job> --source <folder>`."""

from plumbline.cli import main
from plumbline.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS})
