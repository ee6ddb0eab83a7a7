"""Entry point for ``python -m frostline`` and ``spark-submit``."""

from frostline.cli import main

raise SystemExit(main())
