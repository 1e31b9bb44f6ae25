"""Command-line entry point: ``python -m broadsheet --help``."""

from broadsheet.cli import main

if __name__ == "__main__":
    main()
