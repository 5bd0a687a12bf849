"""Entry point for `python -m funnelworks` and spark-submit."""

import sys

from funnelworks.cli import main

sys.exit(main())
