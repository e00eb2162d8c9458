"""Entry point for ``python -m airlytics`` and ``spark-submit``."""

import sys

from airlytics.cli import main

if __name__ == "__main__":
    sys.exit(main())
