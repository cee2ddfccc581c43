"""Entry point for ``python -m tabweave``."""

from tabweave.cli import main

if __name__ == "__main__":
    main()
