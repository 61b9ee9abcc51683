"""Entry point for ``python -m pairscope`` and ``spark-submit``."""

import sys

from pairscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
