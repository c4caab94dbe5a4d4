"""Entry point for `python -m starbuild` and for `spark-submit`."""

from starbuild.cli import main

if __name__ == "__main__":
    main()
