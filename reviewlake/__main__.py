"""Entry point for `python -m reviewlake` and for `spark-submit`."""

from reviewlake.cli import main

if __name__ == "__main__":
    main()
