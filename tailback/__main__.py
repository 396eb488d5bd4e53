"""Run with ``python -m tailback``, or pass this file to ``spark-submit``."""

import sys

from tailback.cli import main

if __name__ == "__main__":
    sys.exit(main())
