"""Entry point for ``python -m formtrace`` and for ``spark-submit``."""

from formtrace.cli import main

main()
