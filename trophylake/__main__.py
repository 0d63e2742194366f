"""CLI entry point. Run ``python -m trophylake`` or pass this file to ``spark-submit``."""

from trophylake.cli import main

if __name__ == "__main__":
    main()
