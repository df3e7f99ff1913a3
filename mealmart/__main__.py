"""Entry point for ``python -m mealmart`` and ``spark-submit``."""

from mealmart.cli import main

if __name__ == "__main__":
    main()
