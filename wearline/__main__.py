"""CLI entry point for ``python -m wearline`` and ``spark-submit``."""

from wearline.cli import main

main()
