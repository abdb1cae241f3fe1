"""Run as ``python -m wardlens``, or pass this file to ``spark-submit``."""

from wardlens.cli import main

if __name__ == "__main__":
    main()
