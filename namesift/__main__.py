"""Entry point for ``python -m namesift`` and for ``spark-submit``."""

import sys

from namesift.cli import main

if __name__ == "__main__":
    sys.exit(main())
