"""Entry point for ``python -m idcohort`` and for ``spark-submit``."""

from idcohort.cli import main

if __name__ == "__main__":
    main()
