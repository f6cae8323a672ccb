"""CLI entry point for `python -m daybook` and `spark-submit daybook/__main__.py`."""

from daybook.cli import main

main()
