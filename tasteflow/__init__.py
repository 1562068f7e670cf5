"""tasteflow: music listening analytics on Apache Spark.

The library turns raw play counts, listen events, genre labels and audio
features into cleaned tables, ratings, classifiers, recommendations and
metrics.  Every operator is a function from DataFrames to DataFrames (or to a
fitted ``pyspark.ml`` model), so a job is a composition that Catalyst plans as
a whole.

Sub-packages:

* ``sources``   - typed readers and writers (Parquet, delimited text, fixed-width logs,
  attribute sidecars).
* ``functions`` - column expressions (id checks, portable hashing, labels, thresholds).
* ``operators`` - DataFrame operators (cleaning, aggregation, indexing, sampling,
  profiling, metrics, listen-feed analytics).
* ``models``    - classifiers and collaborative filtering on ``pyspark.ml``.
* ``streaming`` - Structured Streaming jobs over the listen feed.
* ``plans``     - named end-to-end jobs, each ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
