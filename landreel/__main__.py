"""CLI entry point for ``python -m landreel`` and ``spark-submit``."""

from landreel.cli import main

main()
