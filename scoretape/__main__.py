"""CLI entry point for ``python -m scoretape`` and ``spark-submit``."""

from scoretape.cli import main

if __name__ == "__main__":
    main()
