"""Word association and news event trend analysis on Apache Spark.

``lexitide.jobs`` lists all built-in jobs. The jobs are composed from ``lexitide.operators``
(DataFrame transformations), ``lexitide.functions`` (column expressions) and ``lexitide.sources``
(readers and writers).
"""

__version__ = "0.1.0"
