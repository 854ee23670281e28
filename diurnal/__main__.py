"""Entry point for `python -m diurnal` and `spark-submit`."""

import sys

from diurnal.cli import main

if __name__ == "__main__":
    sys.exit(main())
