"""tripwise: taxi-trip analytics on Spark.

Raw trip Parquet becomes a bronze table with lineage, a silver table of complete and plausible
trips with a duration and calendar features, profiles and reports over those tables, and a
gradient-boosted model of trip duration that scores client requests into a prediction log.

Layout:

- ``schemas``: column lists, types and the roles the columns play.
- ``sources``: Parquet, JDBC and prediction-log readers and writers.
- ``functions``: Column expressions (duration, calendar parts, cleaning rules, request parsing).
- ``operators``: DataFrame -> DataFrame transforms (cleaning, profiling, reports, features, model).
- ``plans``: jobs over a folder of input tables, one function per report or job.
- ``streaming``: Structured Streaming versions of ingestion, cleaning, scoring and monitors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
