"""CLI entry point, also usable as the ``spark-submit`` application file."""

import sys

from ridelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
