"""gapwise: rental buffer analysis and daily-price modelling on Apache Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``gapwise.sources``   - readers and landing jobs (Parquet tables, workbook and CSV exports).
* ``gapwise.functions`` - column expressions shared by the operators (rental flags, display).
* ``gapwise.operators`` - the analytics: rental flags, buffer scenarios, recommendations,
  profiling, feature preparation, price models and request scoring.
* ``gapwise.plans``     - complete jobs that read a folder of tables and run one analysis.
* ``gapwise.streaming`` - Structured Streaming versions of scoring and landing.
"""

__version__ = "0.1.0"
