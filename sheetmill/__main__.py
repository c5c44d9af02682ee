"""CLI entry point for ``python -m sheetmill`` and ``spark-submit``."""

import sys

from sheetmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
