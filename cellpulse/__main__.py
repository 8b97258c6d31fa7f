"""Entry point for `python -m cellpulse` and `spark-submit`."""

from cellpulse.cli import main

main()
