"""CLI entry point for ``spark-submit``."""

import sys

from crawlweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
