"""Product metrics, usage billing and experiment analysis on PySpark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` reads
and writes tables, and ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.1.0"
