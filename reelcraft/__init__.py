"""reelcraft: Spark-native analytics for a movie catalog and the operations around it.

The package is organised by role:

* ``sources``   - readers and writers (Parquet, CSV, raw log files).
* ``functions`` - reusable column expressions (casts, exact means, tokenising).
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, profiling,
  grouped ratings, log extraction, metric rates, key-value state, training).
* ``streaming`` - Structured Streaming versions of the stateful operators.
* ``plans``     - whole jobs and the named queries, each a function of
  ``(spark, tables_dir)`` that reads the stored tables and returns a DataFrame.
"""

__version__ = "0.1.0"
