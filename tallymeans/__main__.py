"""CLI entry point for ``python -m tallymeans`` and ``spark-submit``."""

from tallymeans.cli import main

if __name__ == "__main__":
    main()
