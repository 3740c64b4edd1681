"""CLI entry point for ``python -m docketry`` and ``spark-submit``."""

from docketry.cli import main

raise SystemExit(main())
