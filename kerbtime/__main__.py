"""CLI entry point for `python -m kerbtime` and `spark-submit`."""

from kerbtime.cli import main

if __name__ == "__main__":
    main()
