"""Entry point for ``python -m quayside`` and ``spark-submit``."""

import sys

from quayside.cli import main

sys.exit(main())
