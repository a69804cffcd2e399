"""Runnable jobs.

Every job takes a SparkSession and the folder holding the landing extracts
(``landing_customers.parquet`` and its siblings) and returns a DataFrame.  Jobs
that store tables write them under a fresh folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they stored.
"""
