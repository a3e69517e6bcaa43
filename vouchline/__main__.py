"""Entry point for ``python -m vouchline`` and ``spark-submit``."""

import sys

from vouchline.cli import main

sys.exit(main())
