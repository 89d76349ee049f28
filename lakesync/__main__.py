"""Entry point for ``python -m lakesync`` and for spark-submit."""

from lakesync.cli.main import main

if __name__ == "__main__":
    raise SystemExit(main())
