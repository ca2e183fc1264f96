"""Entry point for `python -m corkwise` and for spark-submit."""

import sys

from corkwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
