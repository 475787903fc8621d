"""CLI entry point for ``python -m sponsorlens`` and ``spark-submit``."""

from sponsorlens.cli import main

if __name__ == "__main__":
    main()
