"""CLI entry point for ``python -m shredline`` and ``spark-submit``."""

import sys

from shredline.cli import main

if __name__ == "__main__":
    sys.exit(main())
