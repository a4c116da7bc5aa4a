"""CLI entry point for ``python -m shotwise`` and ``spark-submit``."""

from shotwise.cli import main

if __name__ == "__main__":
    main()
