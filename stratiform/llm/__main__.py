"""CLI entry point for the corpus operators: ``python -m stratiform.llm``."""

from stratiform.llm.cli import main

if __name__ == "__main__":
    main()
