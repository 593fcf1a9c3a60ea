import sys

from cohort_catalog.cli import main

if __name__ == "__main__":
    sys.exit(main())
