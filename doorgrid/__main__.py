"""Entry point for ``python -m doorgrid`` and ``spark-submit doorgrid/__main__.py``."""

from doorgrid.cli import main

if __name__ == "__main__":
    main()
