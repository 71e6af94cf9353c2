"""CLI entry point for ``python -m flagfall`` and ``spark-submit``."""

import sys

from flagfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
