"""Entry point for `python -m wayfare` and for `spark-submit`."""

from wayfare.cli import main

if __name__ == "__main__":
    main()
