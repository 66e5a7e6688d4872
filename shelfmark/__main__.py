"""Entry point for ``python -m shelfmark``."""

from shelfmark.cli import main

main()
