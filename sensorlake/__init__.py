"""sensorlake: air-quality sensor pipelines and collection analytics on Spark.

Every operator is a plain function over DataFrames or Columns, expressed with
Spark's DataFrame, SQL, Structured Streaming and MLlib APIs so that Catalyst
plans it and executors do the work.
"""

__version__ = "0.1.0"
