"""CLI entry point for ``python -m tabulant`` and ``spark-submit``."""

from tabulant.cli import main

if __name__ == "__main__":
    main()
