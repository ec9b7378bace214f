"""Entry point for ``python -m shelflens`` and ``spark-submit``."""

from shelflens.cli import main

if __name__ == "__main__":
    main()
