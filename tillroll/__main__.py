"""CLI entry point for `python -m tillroll` and `spark-submit`."""

import sys

from tillroll.cli import main

if __name__ == "__main__":
    sys.exit(main())
