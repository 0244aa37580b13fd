"""Entry point for ``python -m orderlake JOB SOURCE ...``; also works as a spark-submit script."""

from orderlake.cli import main

if __name__ == "__main__":
    main()
