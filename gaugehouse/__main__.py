"""CLI entry point for `python -m gaugehouse` and `spark-submit gaugehouse/__main__.py`."""

import sys

from gaugehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
