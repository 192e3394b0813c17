"""Entry point for ``python -m tallybarn`` and ``spark-submit``."""

from tallybarn.cli import main

if __name__ == "__main__":
    main()
