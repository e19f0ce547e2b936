"""Entry point for ``python -m postledger`` and ``spark-submit``."""

from postledger.cli import main

if __name__ == "__main__":
    main()
