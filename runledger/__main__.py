"""Entry point for ``python -m runledger``; can also be passed to ``spark-submit``."""

import sys

from runledger.cli import main

sys.exit(main())
