"""Entry point for the corpus CLI, run with `python -m cupel.llm` or spark-submit."""

from cupel.llm.cli import main

if __name__ == "__main__":
    main()
