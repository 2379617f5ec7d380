"""``python -m wordtally [-D key=value ...] input output``."""

import sys

from wordtally.plans.job import main

if __name__ == "__main__":
    sys.exit(main())
