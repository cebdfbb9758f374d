"""CLI entry point for ``python -m colshield`` and ``spark-submit``."""

import sys

from colshield.cli import main

if __name__ == "__main__":
    sys.exit(main())
