"""Entry point for `python -m wordpairs` and for `spark-submit`."""

from wordpairs.cli import main

if __name__ == "__main__":
    main()
