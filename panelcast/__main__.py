"""Entry point for ``python -m panelcast`` and for ``spark-submit``."""

import sys

from panelcast.cli import main

sys.exit(main())
