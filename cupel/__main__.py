"""CLI entry point for ``python -m cupel``."""

from cupel.cli import main

raise SystemExit(main())
