"""CLI entry point for the corpus jobs: ``python -m holdfast.llm <job> <data folder>``."""

from holdfast.cli import main
from holdfast.llm import queries

if __name__ == "__main__":
    raise SystemExit(main(modules=[queries]))
