"""CLI entry point for `python -m blotter` and `spark-submit`."""

import sys

from blotter.cli import main

if __name__ == "__main__":
    sys.exit(main())
