"""CLI entry point for ``python -m cohortforge.llm`` and ``spark-submit``."""

import sys

from cohortforge.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
