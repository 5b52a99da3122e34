"""CLI entry point for ``python -m roomtide`` and ``spark-submit roomtide/__main__.py``."""

from roomtide.cli import main

if __name__ == "__main__":
    main()
