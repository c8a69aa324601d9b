"""Stock, expiry, demand and procurement analytics for perishable-goods inventories, on Spark.

Reports are plain functions from DataFrames to a DataFrame, built from Spark
built-ins so Catalyst plans them and the same code runs on a laptop or a
cluster. See ``shelfwise.jobs`` for one entry point per report over a folder of
stored tables.
"""

__version__ = "0.1.0"
