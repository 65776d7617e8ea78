"""Entry point for ``python -m spokewise`` and ``spark-submit``."""

from spokewise.cli import main

if __name__ == "__main__":
    main()
