"""Entry point for ``python -m twinledger`` and spark-submit."""

import sys

from twinledger.cli import main

sys.exit(main())
