"""CLI entry point. Run as ``python -m scorebook``, or pass this file to ``spark-submit``."""

import sys

from scorebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
