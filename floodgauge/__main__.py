"""CLI entry point. Run ``python -m floodgauge`` or pass this file to ``spark-submit``."""

import sys

from floodgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
