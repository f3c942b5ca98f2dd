"""CLI entry point for ``python -m tablegate`` and ``spark-submit``."""

import sys

from tablegate.cli import main

sys.exit(main())
