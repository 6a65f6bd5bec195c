"""Entry point for ``python -m liftworks`` and for ``spark-submit``."""

import sys

from liftworks.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
