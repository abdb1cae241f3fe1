"""Entry point for ``python -m wardlens.llm``."""

from wardlens.llm.cli import main

if __name__ == "__main__":
    main()
