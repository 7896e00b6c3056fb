"""Entry point for ``python -m tasteflow`` and spark-submit."""

from tasteflow.cli import main

if __name__ == "__main__":
    main()
