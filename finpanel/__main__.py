"""CLI entry point: ``python -m finpanel --help``."""

from finpanel.cli import main

if __name__ == "__main__":
    main()
