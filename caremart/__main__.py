"""CLI entry point for `python -m caremart` and `spark-submit`."""

import sys

from caremart.cli import main

sys.exit(main())
