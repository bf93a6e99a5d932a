"""Entry point for ``python -m trialsync`` and ``spark-submit``."""

from trialsync.cli import main

if __name__ == "__main__":
    main()
