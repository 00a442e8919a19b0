"""CLI entry point for ``python -m cohortforge`` and ``spark-submit``."""

import sys

from cohortforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
