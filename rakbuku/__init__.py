"""rakbuku: retail loyalty analytics as Spark jobs.

Every job is a plain function that takes Spark DataFrames (or a table
folder) plus explicit parameters and returns a lazy DataFrame.  Work runs
on executors through DataFrame expressions, ``pyspark.ml`` and Structured
Streaming; only small, bounded results (cluster centres, cut-offs) ever
reach the Spark driver.
"""

__version__ = "0.1.0"
