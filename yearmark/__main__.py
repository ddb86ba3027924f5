"""Entry point for ``python -m yearmark`` and spark-submit."""

import sys

from yearmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
