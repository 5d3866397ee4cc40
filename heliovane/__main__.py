"""Run with ``python -m heliovane`` or pass this file to ``spark-submit``."""

import sys

from heliovane.cli import main

sys.exit(main())
