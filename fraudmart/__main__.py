"""Entry point for ``python -m fraudmart`` and ``spark-submit``."""

from fraudmart.cli import main

main()
