"""Entry point for ``python -m iowarden`` and for ``spark-submit``."""

from iowarden.cli import main

if __name__ == "__main__":
    main()
