"""Entry point for ``python -m dockcast.llm`` and ``spark-submit``."""

from dockcast.llm.cli import main

if __name__ == "__main__":
    main()
