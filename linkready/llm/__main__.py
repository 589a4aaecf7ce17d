"""Entry point for `python -m linkready.llm` and `spark-submit`."""

from linkready.llm.cli import main

raise SystemExit(main())
