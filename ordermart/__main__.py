"""Entry point for ``python -m ordermart`` and for spark-submit."""

import sys

from ordermart.cli import main

if __name__ == "__main__":
    sys.exit(main())
