"""Entry point for ``python -m slotledger``; this file can also be passed to spark-submit."""

import sys

from slotledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
