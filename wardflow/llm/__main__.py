"""CLI entry point for the corpus jobs: `python -m wardflow.llm JOB DATA_DIR [--save DIR]`."""

from wardflow.cli import main
from wardflow.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
