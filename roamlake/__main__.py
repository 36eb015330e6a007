"""Entry point for ``python -m roamlake`` and ``spark-submit``."""

from roamlake.cli import main

if __name__ == "__main__":
    main()
