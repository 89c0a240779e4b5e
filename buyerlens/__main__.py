"""Entry point for ``python -m buyerlens`` and for spark-submit."""

from buyerlens.cli import main

if __name__ == "__main__":
    main()
