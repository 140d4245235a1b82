"""Entry point for ``python -m shockframe`` and ``spark-submit``."""

from shockframe.cli import main

if __name__ == "__main__":
    main()
