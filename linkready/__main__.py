"""Entry point for `python -m linkready` and `spark-submit`."""

from linkready.cli import main

raise SystemExit(main())
