"""Entry point for ``python -m shoptrail.llm``."""

from shoptrail.llm.cli import main

main()
