"""CLI entry point. See `python -m modelmill --help` for usage."""

from modelmill.cli import main

if __name__ == "__main__":
    main()
