"""Command-line entry point for the corpus queries: ``python -m slotledger.llm``."""

import sys

from slotledger.cli import main
from slotledger.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(commands=QUERIES))
