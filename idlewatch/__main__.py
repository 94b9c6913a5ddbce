"""Entry point for ``python -m idlewatch`` and ``spark-submit``."""

from idlewatch.cli import main

if __name__ == "__main__":
    main()
