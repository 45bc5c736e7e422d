"""Entry point for `python -m reviewlake.llm` and for `spark-submit`."""

from reviewlake.llm.cli import main

if __name__ == "__main__":
    main()
