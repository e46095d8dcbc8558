"""CLI entry point for ``python -m hearthbook`` and spark-submit."""

from hearthbook.cli import main

if __name__ == "__main__":
    main()
