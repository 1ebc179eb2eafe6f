"""CLI entry point for ``python -m tillcast`` and ``spark-submit``."""

import sys

from tillcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
