"""CLI entry point: ``python -m tickloom``."""

import sys

from tickloom.cli import main

sys.exit(main())
