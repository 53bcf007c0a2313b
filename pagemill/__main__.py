"""Entry point for ``python -m pagemill`` and spark-submit."""

import sys

from pagemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
