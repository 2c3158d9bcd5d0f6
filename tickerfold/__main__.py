"""CLI entry point for ``python -m tickerfold`` and ``spark-submit tickerfold/__main__.py``."""

from tickerfold.cli import main

if __name__ == "__main__":
    main()
