"""CLI entry point for ``python -m quayside`` and ``spark-submit quayside/__main__.py``."""

import sys

from quayside.cli import main

if __name__ == "__main__":
    sys.exit(main())
