"""Run a batch job from the command line: ``python -m textmill --help``."""

from textmill.cli import main

main()
