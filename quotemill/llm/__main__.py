"""CLI entry point for running corpus jobs with ``python -m quotemill.llm``."""

from quotemill import cli
from quotemill.llm import queries

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs(queries))
