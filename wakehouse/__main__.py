"""CLI entry point. Run `python -m wakehouse` or pass this file to spark-submit."""

from wakehouse.cli import main

if __name__ == "__main__":
    main()
