"""Entry point for `python -m floodmark`, also usable as the `spark-submit` application file."""

from floodmark.cli import main

if __name__ == "__main__":
    main()
