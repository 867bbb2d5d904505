"""Entry point for ``python -m finclose`` and for ``spark-submit``."""

from finclose.cli import main

if __name__ == "__main__":
    main()
