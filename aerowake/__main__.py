"""Entry point for ``python -m aerowake`` and ``spark-submit``."""

import sys

from aerowake.cli import main

if __name__ == "__main__":
    sys.exit(main())
