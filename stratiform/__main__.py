"""Entry point for ``python -m stratiform`` and ``spark-submit``."""

from stratiform.cli import main

if __name__ == "__main__":
    main()
