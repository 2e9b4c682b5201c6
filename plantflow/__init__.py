"""plantflow: energy-production analytics and model scoring on Apache Spark.

The library rolls plant readings up into a daily table, clusters plants by
their daily production curves with k-means under dynamic time warping (DTW),
and classifies feature vectors sent to a scoring service, in batch and as a
stream. Every operator takes and returns Spark DataFrames; the jobs in
``plantflow.plans`` read tables from a data folder and run one report each.
"""

__version__ = "0.1.0"
