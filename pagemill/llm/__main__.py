"""Command-line entry point for the training-data operators."""

from pagemill.llm.cli import main

if __name__ == "__main__":
    main()
