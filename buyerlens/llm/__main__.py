"""CLI for the corpus jobs: ``python -m buyerlens.llm JOB DATA_DIR [options]``."""

from buyerlens.cli import main
from buyerlens.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
