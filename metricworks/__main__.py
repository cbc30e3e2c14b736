"""Entry point for ``python -m metricworks`` and for ``spark-submit``."""

from metricworks.cli import main

if __name__ == "__main__":
    main()
