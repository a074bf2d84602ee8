"""Entry point for ``python -m dockcast`` and ``spark-submit``."""

from dockcast.cli import main

if __name__ == "__main__":
    main()
