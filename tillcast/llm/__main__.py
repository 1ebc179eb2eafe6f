"""Entry point for ``python -m tillcast.llm`` and ``spark-submit``."""

from tillcast.llm.cli import main

if __name__ == "__main__":
    main()
