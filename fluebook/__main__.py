"""Entry point for ``python -m fluebook`` and ``spark-submit``."""

import sys

from fluebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
