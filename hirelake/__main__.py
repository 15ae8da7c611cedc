"""Entry point for ``python -m hirelake`` and for ``spark-submit``."""

from hirelake.cli import main

if __name__ == "__main__":
    main()
