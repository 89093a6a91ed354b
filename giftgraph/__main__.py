"""Entry point for ``python -m giftgraph`` and ``spark-submit``."""

from giftgraph.cli import main

main()
