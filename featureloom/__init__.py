"""Feature engineering, statistics, similarity search and model training on Apache Spark.

The package is layered; each layer imports only from those listed before it:

``functions``
    Column expressions over numbers, token lists, vectors and sets.
``plans``
    Distributed building blocks: size-aware tables, skew-resistant joins and global ordering.
``sources``
    Readers for Parquet tables and CSV files.
``operators``
    DataFrame transformations and the models they fit.
``streaming``
    Restartable Structured Streaming queries built from the operators.
``jobs``
    Predefined analyses that take a SparkSession and a data directory and return a DataFrame.
"""

__version__ = "0.1.0"
