"""Entry point for ``python -m stitchplan`` and ``spark-submit``."""

import sys

from stitchplan.cli import main

if __name__ == "__main__":
    sys.exit(main())
