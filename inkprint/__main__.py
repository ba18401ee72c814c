"""Entry point for ``python -m inkprint`` and ``spark-submit``."""

from inkprint.cli import main

if __name__ == "__main__":
    main()
