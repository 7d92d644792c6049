"""Entry point for ``python -m cashward`` and ``spark-submit``."""

from cashward.cli import main

if __name__ == "__main__":
    main()
