"""CLI entry point for ``python -m epitally`` and spark-submit."""

from epitally.cli import main

if __name__ == "__main__":
    main()
