"""Entry point for ``python -m bibliomill`` and ``spark-submit``."""

import sys

from bibliomill.cli import main

if __name__ == "__main__":
    sys.exit(main())
