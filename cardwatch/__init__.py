"""cardwatch: card-transaction anomaly and fraud detection on Spark.

Every operator takes and returns Spark DataFrames and does its work on the
executors; only model-sized results (fences, scaler ranges, tree tables,
centroids) are ever brought to the driver.
"""

__version__ = "0.1.0"
