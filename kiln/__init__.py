"""kiln: PySpark jobs for movie-catalog data integration and analytics.

Subpackages: ``sources`` (readers and schemas), ``sinks`` (writers),
``functions`` (column expressions and small per-row helpers), ``operators``
(DataFrame → DataFrame building blocks), ``plans`` (the jobs) and
``streaming`` (continuous jobs and their state).
"""

__version__ = "0.1.0"
