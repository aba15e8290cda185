"""Run a job with ``python -m hearthbook``, or pass this file to ``spark-submit``."""

import sys

from hearthbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
