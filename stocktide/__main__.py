"""CLI entry point for ``python -m stocktide`` and ``spark-submit``."""

from stocktide.cli import main

if __name__ == "__main__":
    main()
